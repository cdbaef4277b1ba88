"""Named jobs.  Each job is a function ``(spark, data_dir) -> DataFrame`` that
reads the parquet tables of ``data_dir`` and returns its result.

Some jobs ship an independent SQL statement (``<job>.sql`` in this folder,
written for DuckDB over the same tables) that states what the job returns; the
test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL statement stating the result of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
