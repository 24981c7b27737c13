"""Single-node SQL reference implementations of the analyses that have exact results.

The queries use the DuckDB dialect and read views named after a data folder's tables. They define
the expected output without regard to scalability, and the tests compare the Spark jobs to them.
"""

from __future__ import annotations

from importlib import resources

_SHARED_DEFINITIONS = "shared_definitions"


def list_sql_analyses() -> list[str]:
    """Return the sorted names of the analyses that have a reference query."""
    file_names = [entry.name for entry in resources.files(__name__).iterdir()]
    query_names = {
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    }
    return sorted(query_names - {_SHARED_DEFINITIONS})


def build_query(analysis: str) -> str:
    """Build a self-contained query for an analysis, including the shared definitions."""
    shared_sql, analysis_sql = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
        for name in (_SHARED_DEFINITIONS, analysis)
    )
    return f"{shared_sql}SELECT * FROM (\n{analysis_sql})"
