"""Base classes for streaming jobs, and helpers for replaying a stored table through a job."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from accordant.dataflow.limits import BATCH_BYTES
from accordant.dataflow.storage import new_id, spool
from accordant.sources import files
from accordant.sources.stored_table import StoredTable
from accordant.sources.tables import SCHEMAS

DEFAULT_REPLAY_BATCHES = 3


class StreamingJob(ABC):
    """A job that streams Parquet files from ``inbox``, which defaults to a folder next to its checkpoint and tables.

    Attributes:
        feed_table: the name of the table whose declared schema is used to read the input files.
    """

    feed_table: str

    def __init__(self, spark: SparkSession, folder: str, inbox: str | None = None):
        self.spark = spark
        self.folder = folder
        self.inbox = inbox or f"{folder}/inbox"

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to ``stream_df`` and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def arrived(self) -> DataFrame:
        """Read the current contents of the inbox as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[self.feed_table]).parquet(
            self.inbox, recursiveFileLookup=True
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every ``interval`` if given; otherwise process available data and stop."""
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", BATCH_BYTES.of(self.spark)
        )
        stream_df = reader.schema(SCHEMAS[self.feed_table]).parquet(
            self.inbox, recursiveFileLookup=True
        )
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()


class UpsertingJob(StreamingJob):
    """A streaming aggregation whose changed rows are upserted into a stored table after each micro-batch.

    Rows are pre-aggregated before they reach the state store, so hot keys do not cause skew. There is no watermark,
    because late data must never be dropped; the state holds one entry per row of the table.

    Attributes:
        keys: the table's key columns. If empty, changed rows are appended.
    """

    keys: Sequence[str] = ()

    @property
    def table(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/table", self.keys)

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate the stream to one row per key."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        update_writer = self.aggregate(stream_df).writeStream.outputMode("update")
        return update_writer.foreachBatch(self._upsert)

    def read(self) -> DataFrame:
        return self.table.read()

    def _upsert(self, updates_df: DataFrame, batch: int) -> None:
        if str(batch) in self.table.batches():
            # This batch was committed before a restart, but the state store only advances if the rows are computed.
            updates_df.write.format("noop").mode("append").save()
        else:
            self.table.add(updates_df, str(batch))


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse across sinks. Partitions lost with an executor are recomputed from the inbox."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def replay(
    df: DataFrame,
    arrival_col: str,
    job: StreamingJob,
    deliveries: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Backfill a job by replaying a stored table in arrival order, and return the job's output.

    The time range of ``arrival_col`` is split into ``deliveries`` equal periods. Each period's files are moved to
    the inbox and the job is restarted from its checkpoint, as a scheduler would do. Rerunning a replay, after an
    interruption or on a table that has grown, delivers only the rows that are not yet in the inbox.
    """
    spark = df.sparkSession
    files.make_folder(spark, job.inbox)
    if files.list_names(spark, job.inbox):
        job.start().awaitTermination()
        df = _get_undelivered_rows(df, job.arrived(), arrival_col)
        if df.isEmpty():
            return job.read()

    staging_path = f"{job.folder}/waiting-{new_id()}"
    arrival_seconds = F.unix_seconds(arrival_col)
    min_seconds, max_seconds = df.agg(
        F.min(arrival_seconds), F.max(arrival_seconds)
    ).first()
    if min_seconds is None:
        df.write.parquet(f"{staging_path}/period=0")
    else:
        period = F.floor(
            (arrival_seconds - min_seconds)
            * deliveries
            / (max_seconds - min_seconds + 1)
        )
        df.withColumn("period", period).write.partitionBy("period").parquet(
            staging_path
        )

    for period_index in range(deliveries):
        if files.exists(
            spark, partition_path := f"{staging_path}/period={period_index}"
        ):
            files.commit_path(spark, partition_path, f"{job.inbox}/replay-{new_id()}")
            job.start().awaitTermination()
    return job.read()


def _get_undelivered_rows(
    df: DataFrame, delivered_df: DataFrame, arrival_col: str
) -> DataFrame:
    """Return rows past the delivered high-water mark, falling back to a full diff if row counts don't reconcile."""
    delivered_count, high_water_mark = delivered_df.agg(
        F.count("*"), F.max(F.unix_micros(arrival_col))
    ).first()
    new_df = (
        df
        if high_water_mark is None
        else df.filter(F.col(arrival_col) > F.timestamp_micros(F.lit(high_water_mark)))
    )
    return (
        new_df
        if delivered_count + new_df.count() == df.count()
        else spool(df.exceptAll(delivered_df))
    )
