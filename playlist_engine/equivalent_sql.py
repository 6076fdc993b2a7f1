"""Equivalent DuckDB SQL for the jobs, used as documentation and as an independent check."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def get_equivalent_sql(job: Callable) -> str | None:
    """Return the job's reference query, or None if the job has no fixed expected result.

    The query reads from views named after the input tables.
    """
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    query_file = resources.files(package) / f"{job.__name__}.sql"
    if not query_file.is_file():
        return None
    shared_file = resources.files("playlist_engine.sources") / "parsed_tables.sql"
    return f"{shared_file.read_text('utf-8')}SELECT * FROM (\n{query_file.read_text('utf-8')})"
