"""Audit trail: one log row per job step, written whether the step succeeds or fails."""

from __future__ import annotations

import datetime as dt
import logging
from contextlib import contextmanager

from saldo.sources.warehouse import Warehouse

LOG = logging.getLogger(__name__)

SQL_METHOD = "sql procedure"
SCRIPT_METHOD = "python script"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def _append_or_warn(warehouse: Warehouse, rows: list[dict]) -> None:
    """Append audit rows; a log that cannot be written changes nothing about the step it reports."""
    try:
        warehouse.append_audit(rows)
    except Exception:
        LOG.exception("audit rows not written: %s", rows)


class Step:
    """Outcome of one audited step; the body sets ``counts`` before it ends."""

    def __init__(self) -> None:
        self.counts: list[tuple[dt.date | None, int | None]] = []


@contextmanager
def audited(warehouse: Warehouse, table_name: str, method: str, on_dates: list[dt.date | None],
            message: str = ""):
    """Run a step and append its audit rows.

    On success one row per entry of ``step.counts`` is appended with status
    ``success``.  On failure one ``error`` row per requested day is appended
    (records_count null for scripts, 0 for procedures) and the error re-raised.
    """
    step = Step()
    start = _now()
    try:
        yield step
    except Exception as exc:
        end = _now()
        count = None if method == SCRIPT_METHOD else 0
        _append_or_warn(warehouse, [
            dict(start_time=start, end_time=end, records_count=count, status="error",
                 message=f"{message}: {type(exc).__name__}: {exc}",
                 table_name=table_name, method=method, on_date=d)
            for d in (on_dates or [None])
        ])
        raise
    end = _now()
    _append_or_warn(warehouse, [
        dict(start_time=start, end_time=end, records_count=n, status="success",
             message=f"{message} {d.isoformat() if d else ''}".strip(),
             table_name=table_name, method=method, on_date=d)
        for d, n in step.counts
    ])
