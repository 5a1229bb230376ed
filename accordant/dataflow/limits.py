"""Size thresholds above which jobs split up the work instead of using a simple plan. They never affect results."""

from math import ceil
from typing import NamedTuple

from pyspark.sql import SparkSession

MEBIBYTE = 1024 * 1024


class Limit(NamedTuple):
    """A numeric threshold that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum measured size of the broadcast side of a join.
BROADCAST_BYTES = Limit("spark.accordant.broadcastBytes", 32 * MEBIBYTE)
# Maximum number of labels whose entries are broadcast when the full lookup table is too large.
MAX_FREQUENT_LABELS = Limit("spark.accordant.frequentLabels", 100_000)
# Maximum rows per group that a single task may sort or hold in memory.
MAX_GROUP_ROWS = Limit("spark.accordant.groupRows", 100_000)
# Target rows per task for steps that buffer or sort rows. Larger inputs get more tasks.
ROWS_PER_TASK = Limit("spark.accordant.taskRows", 250_000)
# Maximum size of an upload parsed entirely by its scan task, and the records per block for larger uploads.
MAX_UNSPLIT_UPLOAD_BYTES = Limit("spark.accordant.wholeUploadBytes", MEBIBYTE)
RECORDS_PER_BLOCK = Limit("spark.accordant.blockRecords", 4096)
# Maximum number of providers whose weights may be collected to the driver during refinement.
PROVIDER_COUNT_THRESHOLD = Limit("spark.accordant.fewProviders", 1000)
# Maximum input bytes per streaming micro-batch. A larger backlog is processed in multiple batches.
BATCH_BYTES = Limit("spark.accordant.batchBytes", 64 * 1024 * MEBIBYTE)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: float) -> int:
    """Return a task count that scales with ``row_count`` to keep the rows per task bounded."""
    return max(get_shuffle_partitions(spark), ceil(row_count / ROWS_PER_TASK.of(spark)))
