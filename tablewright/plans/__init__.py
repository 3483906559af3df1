"""Catalog tables, loads and ready-to-run jobs over a feed folder, with reference SQL."""
