"""Reference SQL for the reports, written for DuckDB over the same tables.

Each file states, in plain SQL with the business's default parameters, what
the report of the same name returns. The test-suite runs both and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Report name -> SQL text, for every ``<name>.sql`` beside this module."""
    return {f.name[:-4]: f.read_text() for f in resources.files(__name__).iterdir() if f.name.endswith(".sql")}
