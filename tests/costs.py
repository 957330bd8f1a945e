"""Helpers for collecting Spark stage metrics in tests."""

from collections import namedtuple
from uuid import uuid4

Stage = namedtuple("Stage", "tasks rows_fetched rows_shuffled rows_read")


def run_with_stage_metrics(spark, action):
    """Call ``action`` and return its result with metrics for the stages it ran."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # In a long session, skipped stages are the first to be evicted from the status store.
    retained_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    attempts = map(status_store.lastStageAttempt, retained_ids)
    return result, [
        Stage(
            a.numTasks(),
            a.shuffleReadRecords(),
            a.shuffleWriteRecords(),
            a.inputRecords(),
        )
        for a in attempts
        if a.numCompleteTasks()
    ]


def max_rows_per_task(stages):
    """Return the highest per-stage average of shuffle records read per task."""
    return max(stage.rows_fetched / stage.tasks for stage in stages)


def rows_read(stages):
    """Return the total number of rows the stages read from files."""
    return sum(stage.rows_read for stage in stages)
