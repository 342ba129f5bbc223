"""Reference SQL for DuckDB, collected from the modules that define the jobs.

Each statement runs over the assay tables registered as views under their own names and
states what the job of the same name returns; tests compare the two. A statement sits next
to its job, in the job's module, under ``REFERENCE_SQL``.
"""

from __future__ import annotations

from collections.abc import Callable


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL."""
    out: dict[str, str] = {}
    return out
