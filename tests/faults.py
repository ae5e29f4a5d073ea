"""Fault injection for testing crash recovery."""

import contextlib

import pytest

from rooftally.sources.tables import Table


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextlib.contextmanager
def crash_when_writing(name: str, moment: str = "before", skip: int = 0):
    """Inject and expect a crash in a write to table ``name``, after ``skip`` such writes succeed.

    ``moment`` is ``before`` or ``after`` the write, ``midway`` (Spark has deleted the old files
    but not yet committed the new ones), or ``staging`` (while the rows are still being staged).
    """
    original_write, allowed_writes = Table._write, []

    def failing_write(table: Table, df, path: str, mode: str, rebalance: bool) -> None:
        if table.name != name or (path == table.path) == (moment == "staging"):
            return original_write(table, df, path, mode, rebalance)
        if len(allowed_writes) < skip:
            allowed_writes.append(path)
            return original_write(table, df, path, mode, rebalance)
        if moment == "midway" and table.partition_by:
            table.drop(
                {str(value) for (value,) in df.select(table.partition_by[0]).collect()}
            )
        elif moment != "before":
            original_write(
                table, df.limit(0) if moment == "midway" else df, path, mode, rebalance
            )
        raise SimulatedCrash("planned crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned crash"
    ):
        patch.setattr(Table, "_write", failing_write)
        yield
