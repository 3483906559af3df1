"""DuckDB reference SQL for the jobs whose result plain SQL can state.

Each ``.sql`` file beside this module computes, over the raw feeds
registered as views under their feed names, exactly the rows one job
returns. They are brute-force statements (window functions over whole
keys, correlated subqueries) meant as an independent check, not as a
plan to run at scale.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str, *given: str) -> str:
    """A statement by name. Those in `given` come first in it, as tables under their own names."""
    sql = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    tables = ",\n".join(f"{g} AS (\n{reference_sql(g)}\n)" for g in given)
    return f"WITH {tables}\nSELECT * FROM (\n{sql}\n)" if given else sql
