"""Reference SQL of the reports, in DuckDB's dialect.

Each ``<name>.sql`` states what the job of the same name returns, written
independently of the Spark plan, over the raw tables registered as views
under their own names. The shared prelude derives the cleaned tables; a query
body either starts with ``SELECT`` or adds more common table expressions
with a leading comma. The test suite compares every job with its SQL.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "_cleaned_tables"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """Full SQL text of one reference query: prelude plus body."""
    return _read(PRELUDE) + "\n" + _read(name)


def available() -> list:
    """Names of all reference queries."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
