"""Preparing text corpora for training: filters, duplicate search, cleaning and tokenizing.

Each module holds one operator on a documents DataFrame and, beside it, the job that applies the
operator to the whole `documents` (or `pages`) table of a folder. Operators read only the columns
they are given by name and return the id column with their own results, so further columns of the
input, whatever their names, are left alone.
"""
