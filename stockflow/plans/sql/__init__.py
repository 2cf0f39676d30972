"""Reference SQL stating what some reports return, one file per report.

The files are plain SQL over the tables registered as views under their own
names.  The test suite runs them in DuckDB and compares the rows with the
Spark plans.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
