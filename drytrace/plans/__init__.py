"""End-to-end jobs over the stored tables, each returning a lazy DataFrame.

Some jobs ship a ``<name>.sql`` file beside their code: the same result
written as plain SQL over the input tables (DuckDB dialect), used by the tests
as an independent statement of what the job computes.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` stored beside the job modules."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
