"""Failure injection at the points where a job publishes table versions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from unittest.mock import patch

from starmart.sources.folders import Folder

_INJECTED_FAILURE_MESSAGE = "planned stop"


def fail_at_each_rename(job: Callable[[], object]) -> Iterator[None]:
    """Fail a job before its first commit to each table, yield, and retry until it succeeds."""
    original_move = Folder.move_to
    failed_tables = set()

    def fail_once_per_table(source: Folder, target: Folder) -> None:
        table_path, is_published, _ = target.path.rpartition("/v0")
        if is_published and table_path not in failed_tables:
            failed_tables.add(table_path)
            raise OSError(_INJECTED_FAILURE_MESSAGE)
        original_move(source, target)

    while True:
        try:
            with patch.object(Folder, "move_to", fail_once_per_table):
                job()
        except Exception as error:
            if _INJECTED_FAILURE_MESSAGE not in str(error):
                raise
            yield
        else:
            assert failed_tables
            return
