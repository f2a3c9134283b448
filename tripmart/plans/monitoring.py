"""Persistent run history: the status, row counts and duration of each stage."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.literals import create_small_dataframe
from tripmart.schema import Table, to_ddl
from tripmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_STAGES = Table(
    "run_stages",
    key=("run_no", "stage"),
    columns={
        "run_no": "int",
        "stage": "string",
        "status": "string",
        "started_at": "timestamp_ntz",
        "seconds": "double",
        "error": "string",
        "rows_in": "bigint",
        "rows_out": "bigint",
        "counts": "map<string, bigint>",
    },
)
RUN_ALARMS = Table(
    "run_alarms",
    key=("run_no",),
    columns={"run_no": "int", "stage": "string", "error": "string"},
)


class StageFailed(RuntimeError):
    """Raised when a stage fails. Subsequent stages are skipped."""

    def __init__(self, stage: str):
        super().__init__(f"the {stage} stage failed")
        self.stage = stage


class StageCounts(NamedTuple):
    """A stage's input and output row counts, plus any additional named counts."""

    rows_in: int
    rows_out: int
    counts: dict[str, int]


class _StageOutcome(NamedTuple):
    stage: str
    status: str
    started_at: datetime | None = None
    seconds: float | None = None
    error: str | None = None
    rows_in: int | None = None
    rows_out: int | None = None
    counts: dict[str, int] | None = None


def run_monitored(
    history: Warehouse, stages: Mapping[str, Callable[[], StageCounts]]
) -> None:
    """Run stages in order and record the run in ``history``, whether it succeeds or fails.

    After a failure the remaining stages are skipped, an alarm is stored and logged, and :class:`StageFailed` is raised.
    Start times are in UTC.
    """
    outcomes = {name: _StageOutcome(name, "skipped") for name in stages}
    try:
        for name, stage in stages.items():
            log.info("%s started", name)
            started_at, timer_start = (
                datetime.now(timezone.utc).replace(tzinfo=None),
                time.monotonic(),
            )
            try:
                result = stage()
            except Exception as error:
                log.error("%s failed: %s", name, error)
                message = f"{type(error).__name__}: {error}"
                outcomes[name] = _StageOutcome(
                    name, "failed", started_at, time.monotonic() - timer_start, message
                )
                raise StageFailed(name) from error
            log.info("%s counted %s", name, result.counts)
            outcomes[name] = _StageOutcome(
                name,
                "succeeded",
                started_at,
                time.monotonic() - timer_start,
                None,
                *result,
            )
    finally:
        _record_outcomes(history, list(outcomes.values()))


def read_history(history: Warehouse) -> DataFrame:
    """Return one row per run and stage, with ``alarm`` set on all stages of a run that raised an alarm."""
    snapshot = history.snapshot()
    alarms = snapshot.read(RUN_ALARMS).select("run_no", F.lit(True).alias("alarm"))
    return (
        snapshot.read(RUN_STAGES)
        .join(alarms, "run_no", "left")
        .fillna({"alarm": False})
    )


def _record_outcomes(history: Warehouse, outcomes: list[_StageOutcome]) -> None:
    with history.transaction() as txn:
        txn.create(RUN_STAGES, RUN_ALARMS)
        alarms = [
            (outcome.stage, outcome.error)
            for outcome in outcomes
            if outcome.status == "failed"
        ]
        for table, rows in ((RUN_STAGES, outcomes), (RUN_ALARMS, alarms)):
            if rows:
                run_rows = [(txn.version + 1, *row) for row in rows]
                txn.append(
                    table,
                    create_small_dataframe(
                        history.spark, run_rows, to_ddl(table.columns)
                    ).coalesce(1),
                )
