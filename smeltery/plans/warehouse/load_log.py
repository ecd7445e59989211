"""Load run tracking: the status, row counts and duration of each table load."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from smeltery.plans.warehouse.layers import Warehouse
from smeltery.runtime.parallel import run_in_parallel
from smeltery.runtime.session import create_small_dataframe
from smeltery.schemas import DOUBLE, LONG, TEXT, columns
from smeltery.sources.journal import CommitLog

logger = logging.getLogger(__name__)

LOAD_REPORT = columns(
    layer=TEXT,
    table_name=TEXT,
    status=TEXT,
    rows_in=LONG,
    rows_out=LONG,
    seconds=DOUBLE,
    error=TEXT,
)


class RowCounts(NamedTuple):
    """Row counts for a step's input (lines, source rows or, in a merge, existing rows) and output."""

    rows_in: int
    rows_out: int


class LoadError(RuntimeError):
    """Raised when a table fails to load. The table retains its previous rows."""


class LoadRun:
    """A single warehouse load. Progress is persisted so that it survives a process restart."""

    def __init__(
        self, warehouse: Warehouse, load_time: datetime, steps: Iterable[dict] = ()
    ):
        self.warehouse = warehouse
        self.load_time = load_time
        self._steps = {(step["layer"], step["table_name"]): step for step in steps}
        self._version, _ = _journal(warehouse).latest()
        self._lock = threading.Lock()

    @classmethod
    def begin(cls, warehouse: Warehouse, load_time: datetime | None = None) -> LoadRun:
        """Start a load whose rows are all stamped with ``load_time`` (default: the current time)."""
        load = cls(warehouse, load_time or datetime.now())
        load._save()
        return load

    @classmethod
    def latest(cls, warehouse: Warehouse) -> LoadRun:
        """Restore the most recent load from the commit log, to report on it or resume it."""
        _, entry = _journal(warehouse).latest()
        if entry is None:
            raise LookupError(f"{warehouse.location} has never been loaded")
        return cls(
            warehouse, datetime.fromisoformat(entry["load_time"]), entry["steps"]
        )

    def has_reached(self, layer: str) -> bool:
        """Return whether this load has recorded a step for any table in ``layer``."""
        return any(layer == step_layer for step_layer, _ in self._steps)

    def unfinished(self, layer: str, tables: Iterable[str]) -> list[str]:
        """Return the ``tables`` that this load has not completed."""
        completed = {
            key for key, step in self._steps.items() if step["status"] == "loaded"
        }
        return [table for table in tables if (layer, table) not in completed]

    def run(
        self,
        layer: str,
        tables: Iterable[str],
        load_table: Callable[[str], RowCounts],
        *,
        one_by_one: bool = False,
    ) -> None:
        """Call ``load_table`` for each table and record the outcome. Raises ``LoadError`` on failure.

        Tables load in parallel, so one failure does not block the others. With ``one_by_one`` they
        load sequentially in the given order, and any tables after a failure remain pending.
        """
        tables = list(tables)
        self._record(layer, tables, status="pending")
        steps = [partial(self._attempt, layer, table, load_table) for table in tables]
        if one_by_one:
            for step in steps:
                step()
        else:
            run_in_parallel(self.warehouse.spark, steps)

    def report(self) -> DataFrame:
        """Return one row per table, with status ``pending``, ``loaded`` or ``failed``."""
        return create_small_dataframe(
            self.warehouse.spark, list(self._steps.values()), LOAD_REPORT
        )

    def _attempt(
        self, layer: str, table: str, load_table: Callable[[str], RowCounts]
    ) -> None:
        start_time = time.monotonic()

        def elapsed_seconds() -> float:
            return round(time.monotonic() - start_time, 3)

        try:
            counts = load_table(table)
        except Exception as error:
            message = f"{type(error).__name__}: {error}".splitlines()[0]
            self._record(
                layer,
                [table],
                status="failed",
                seconds=elapsed_seconds(),
                error=message,
            )
            raise LoadError(f"loading {layer}.{table} failed: {message}") from error
        self._record(
            layer,
            [table],
            status="loaded",
            seconds=elapsed_seconds(),
            **counts._asdict(),
        )
        logger.info(
            "loaded %s.%s: %d rows in %.1f s",
            layer,
            table,
            counts.rows_out,
            elapsed_seconds(),
        )

    def _record(self, layer: str, tables: Iterable[str], **outcome: object) -> None:
        with self._lock:
            for table in tables:
                self._steps[layer, table] = {
                    "layer": layer,
                    "table_name": table,
                    **outcome,
                }
            self._save()

    def _save(self) -> None:
        entry = {
            "load_time": self.load_time.isoformat(),
            "steps": list(self._steps.values()),
        }
        _journal(self.warehouse).add(self._version, entry)
        self._version += 1


def _journal(warehouse: Warehouse) -> CommitLog:
    return CommitLog(warehouse.location / "control" / "loads")
