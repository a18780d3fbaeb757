"""Collect Spark stage metrics for the jobs triggered by a block of code."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter of `rows_read` and `rows_shuffled` by the block's jobs, populated on exit."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), rows_shuffled=stage.shuffleWriteRecords()
        )
