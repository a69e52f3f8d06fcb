"""File stream sources and exactly-once micro-batch processing."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillguard import settings
from tillguard.errors import InputError
from tillguard.storage.files import Location
from tillguard.storage.layouts import Layout
from tillguard.storage.scratch import materialize, scratch_scope
from tillguard.storage.stored_table import StoredTable


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, with access to the tables of the job processing it.

    Spark replays an interrupted batch on restart, and tables that already committed it skip the
    write. ``stream`` identifies the checkpoint, so tables can also detect a reset of batch ids.
    """

    rows: DataFrame
    stream: str
    number: int
    output_path: str

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def table(self, name: str, layout: Layout | None = None) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.output_path}/{name}", layout, self.stream
        )

    def append(
        self, table_name: str, df: DataFrame, layout: Layout | None = None
    ) -> StoredTable:
        return self.table(table_name, layout).append(df, self.number)

    def upsert(
        self,
        table_name: str,
        df: DataFrame,
        key: Sequence[str],
        layout: Layout | None = None,
    ) -> StoredTable:
        return self.table(table_name, layout).upsert(df, key, self.number)

    def part(self, stream_name: str) -> DataFrame:
        """Return the rows from one of the named streams passed to ``union_streams``."""
        return self.rows.filter(f"{stream_name} IS NOT NULL").select(f"{stream_name}.*")

    def unseen(self, df: DataFrame, table_name: str, key: Sequence[str]) -> DataFrame:
        """Deduplicate ``df`` by ``key`` and drop the keys already present in ``table_name``.

        Rows with the same key must be exact duplicates, so that they map to the same partition.
        """
        new_rows = df.dropDuplicates(key)
        table = self.table(table_name)
        if table.exists():
            candidates = table.read_like(df, df.columns)
            # Semi-joining the table to the batch first lets Spark broadcast a small batch.
            new_rows = new_rows.join(
                candidates.join(new_rows, list(key), "left_semi"),
                list(key),
                "left_anti",
            )
        return materialize(new_rows.select(*df.columns))


def read_inbox_stream(spark: SparkSession, inbox: str, schema: StructType) -> DataFrame:
    """Read the Parquet files arriving in ``inbox`` as a streaming DataFrame."""
    if not Location(spark, inbox).is_folder():
        raise InputError(f"The inbox {inbox} does not exist.")
    reader = spark.readStream.schema(schema)
    if max_bytes := settings.max_batch_bytes(spark):
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(inbox)


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union streams, one struct column each, so that they share micro-batches and a checkpoint."""
    wrapped = (df.select(struct("*").alias(name)) for name, df in streams.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), wrapped
    )


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[MicroBatch], object],
    output_path: str,
    every_seconds: int | None,
) -> StreamingQuery:
    """Start or resume the streaming query, calling ``handler`` on each micro-batch."""
    checkpoint_path = f"{output_path}/_checkpoint"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = json.loads(
            Location(batch_df.sparkSession, f"{checkpoint_path}/metadata").read_text()
        )
        with scratch_scope():
            handler(MicroBatch(batch_df, metadata["id"], batch_id, output_path))

    writer = stream.writeStream.foreachBatch(process_batch)
    if every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    return writer.option("checkpointLocation", checkpoint_path).start()
