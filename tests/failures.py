"""Fault injection that simulates executor loss in a local Spark session."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Unregister all shuffle output once during each job, forcing upstream stages to be recomputed."""
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event, affected_job_ids = Event(), set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.005):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                affected_job_ids.update(new_job_ids)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    stages = (
        status_tracker.getStageInfo(stage_id)
        for job in map(status_tracker.getJobInfo, affected_job_ids)
        if job
        for stage_id in job.stageIds
    )
    assert any(
        stage and stage.currentAttemptId for stage in stages
    ), "no stage had to run again"
