"""Collect shuffle metrics and job counts from Spark's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class StageMetrics:
    """Total shuffle records written across all stages, and the number of jobs."""

    shuffled_rows: int = 0
    jobs: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[StageMetrics]:
    """Yield metrics for the jobs run inside the block. They are populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = StageMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    assert jobs
    metrics.jobs = len(jobs)
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In long-running sessions, the status store evicts skipped stages first.
        if tracker.getStageInfo(stage_id):
            metrics.shuffled_rows += status_store.lastStageAttempt(
                stage_id
            ).shuffleWriteRecords()
