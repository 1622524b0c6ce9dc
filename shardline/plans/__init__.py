"""Jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

A job reads the tables it needs from ``folder`` (``<folder>/<table>.parquet``)
and composes operators from ``shardline.operators``. Some jobs have an
equivalent SQL statement stored beside them as ``<job>.sql``; it states the same
result over views named like the tables and serves as an independent check.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL statement stored for job ``name``, if there is one."""
    f = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return f.read_text(encoding="utf-8") if f.is_file() else None


def reference_sql_names() -> list[str]:
    d = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))
