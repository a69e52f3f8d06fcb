"""Count the rows Spark reads and shuffles, using its task metrics."""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_row_metrics(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run ``action`` and return the number of rows ``read`` from storage and ``shuffled``.

    ``per_task`` is the maximum, across stages, of the average shuffle rows read per task.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    metrics = Counter()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )
            per_task = stage.shuffleReadRecords() // max(stage.numTasks(), 1)
            metrics["per_task"] = max(metrics["per_task"], per_task)
    return metrics
