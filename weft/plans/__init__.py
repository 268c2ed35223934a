"""Named queries over a folder of tables, and whole file-to-file jobs.

Reference SQL for a query, where its result can be stated in SQL, lives in
``weft/plans/sql/<query>.sql`` and runs on DuckDB over the same tables
registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL text for ``name``, or None when there is none."""
    path = resources.files("weft.plans").joinpath("sql", f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files("weft.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
