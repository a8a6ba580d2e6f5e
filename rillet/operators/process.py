"""Per-task user logic with setup and teardown (the process-function pattern)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from rillet._shipping import ship_package


class LineMeasure:
    """Example per-task user logic: measures each line.

    ``open`` runs once per task before the first row and ``close`` after the
    last one, also when the task fails.  ``opened``/``closed`` record it.
    """

    def __init__(self) -> None:
        self.opened = False
        self.closed = False

    def open(self, task_id: int) -> None:
        self.task_id = task_id
        self.opened = True

    def process(self, batch: pd.DataFrame) -> pd.DataFrame:
        values = batch["value"].fillna("")
        return pd.DataFrame({
            "line_id": batch["line_id"].astype("int64"),
            "n_chars": values.str.len().astype("int32"),
            "n_bytes": values.map(lambda s: len(s.encode("utf-8"))).astype("int32"),
            "task_id": pd.Series([self.task_id] * len(batch), dtype="int64"),
        })

    def close(self) -> None:
        self.closed = True


def process_partitions(
    df: DataFrame, make_logic: Callable[[], object], schema: str
) -> DataFrame:
    """Run user logic over each task's rows in Arrow batches.

    ``make_logic()`` builds an object with ``open(task_id)``,
    ``process(pandas.DataFrame) -> pandas.DataFrame`` and ``close()``.  Open
    happens before the first batch, close after the last, in a ``finally`` so
    a failing task still releases its resource.
    """

    ship_package()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        logic = make_logic()
        logic.open(ctx.taskAttemptId() if ctx is not None else -1)
        try:
            for batch in batches:
                yield logic.process(batch)
        finally:
            logic.close()

    return df.mapInPandas(run, schema)
