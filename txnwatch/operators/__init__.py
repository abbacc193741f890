"""DataFrame-in, DataFrame-out operators: detection, reports, audits and table upkeep.

``sql/`` holds, per query, an independent statement of its result in DuckDB SQL over
views named as the tables; the tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the queries that have a reference SQL statement."""
    folder = resources.files(__name__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
