"""Row counts of the steps in plans that have run."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter


class ShuffleMetrics(NamedTuple):
    columns: set[str]
    rows: int
    tasks: int


def iter_plan_nodes(rows: DataFrame) -> Iterator:
    """Compute a frame and yield every node of its final plan."""
    rows.collect()
    pending = [rows._jdf.queryExecution().executedPlan()]
    while pending:
        step = pending.pop()
        if (name := step.nodeName()) == "AdaptiveSparkPlan":
            pending.append(step.executedPlan())
        elif name.endswith("QueryStage"):
            pending.append(step.plan())
        else:
            children = step.children()
            pending += [children.apply(number) for number in range(children.size())]
            yield step


def shuffles_of(rows: DataFrame) -> list[ShuffleMetrics]:
    return [
        ShuffleMetrics(
            set(step.schema().fieldNames()),
            step.metrics().apply("shuffleRecordsWritten").value(),
            step.numPartitions(),
        )
        for step in iter_plan_nodes(rows)
        if step.nodeName() == "Exchange"
    ]


def record_writes(monkeypatch, measure: Callable[[DataFrame], list]) -> list:
    """A list that gains the measurements of every frame written from now on."""
    found = []

    def recording(write: Callable) -> Callable:
        def record(writer: DataFrameWriter, *given, **options) -> None:
            found.extend(measure(writer._df))
            write(writer, *given, **options)

        return record

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, recording(getattr(DataFrameWriter, name))
        )
    return found
