"""Read physical plans and task metrics from the test session's Spark event log."""

import json
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession


def _walk_plan(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _walk_plan(child)


class EventLogRecorder:
    """Inspect the Spark events logged since this recorder was created."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        [self._file] = Path(urlparse(spark.conf.get("spark.eventLog.dir")).path).glob(
            "local-*"
        )
        self._catch_up()
        self._start = self._file.stat().st_size

    def _catch_up(self) -> None:
        # Spark flushes the event log when a job ends, so run a trivial job.
        self._spark.range(1).collect()
        self._spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)

    def _events(self, substring: str) -> Iterator[dict]:
        self._catch_up()
        with self._file.open("rb") as log:
            log.seek(self._start)
            yield from (json.loads(line) for line in log if substring.encode() in line)

    def operators(self) -> set[str]:
        """Return the physical operator names in all executed plans, including those upstream of checkpoints."""
        plans = (event["sparkPlanInfo"] for event in self._events('"sparkPlanInfo"'))
        return {node["nodeName"] for plan in plans for node in _walk_plan(plan)}

    def _row_counters(self, path: str) -> set[int]:
        return {
            metric["accumulatorId"]
            for event in self._events('"sparkPlanInfo"')
            for node in _walk_plan(event["sparkPlanInfo"])
            if "Location" in node["metadata"] and path in node["metadata"]["Location"]
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        }

    def rows_read(self, path: str = "") -> int:
        """Return the number of rows read from files whose location contains ``path``."""
        accumulator_ids = self._row_counters(path)
        tasks = (event["Task Info"] for event in self._events('"SparkListenerTaskEnd"'))
        updates = (update for task in tasks for update in task["Accumulables"])
        return sum(
            int(update["Update"])
            for update in updates
            if update["ID"] in accumulator_ids
        )

    def input_records(self) -> int:
        """Return the total number of input records read by all tasks, regardless of file type."""
        tasks = (
            event["Task Metrics"]
            for event in self._events('"SparkListenerTaskEnd"')
            if "Task Metrics" in event
        )
        return sum(task["Input Metrics"]["Records Read"] for task in tasks)

    def first_scan(self, path: str) -> list[int]:
        """Return per-task row counts for the first stage that scanned files whose location contains ``path``."""
        accumulator_ids = self._row_counters(path)
        task_reads = [
            (event["Stage ID"], int(update["Update"]))
            for event in self._events('"SparkListenerTaskEnd"')
            for update in event["Task Info"]["Accumulables"]
            if update["ID"] in accumulator_ids
        ]
        return [
            row_count
            for stage_id, row_count in task_reads
            if stage_id == min(task_reads)[0]
        ]

    def _task_metrics(self) -> list[dict]:
        return [
            event["Task Metrics"]
            for event in self._events('"SparkListenerTaskEnd"')
            if "Task Metrics" in event
        ]

    def shuffled_records(self) -> int:
        """Return the total number of shuffle records written by all tasks."""
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in self._task_metrics()
        )

    def largest_shuffle_read(self) -> int:
        """Return the maximum number of shuffle records read by a single task."""
        return max(
            task["Shuffle Read Metrics"]["Total Records Read"]
            for task in self._task_metrics()
        )
