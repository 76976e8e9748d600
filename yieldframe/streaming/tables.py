"""A streaming table sink with exactly-once semantics across restarts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from yieldframe.operators.rows import first_per_key
from yieldframe.runtime import scratch_tables, create_small_df, union_all
from yieldframe.sources.storage import Folder


@dataclass(frozen=True)
class StreamedTable:
    """A table of the rows emitted by ``stream``. If ``keys`` is set, rows are upserted by key.

    Each micro-batch writes only its inserts and updates to its own partition, so replays are idempotent.
    Every ``compact_every`` batches a keyed table is compacted into a full snapshot, and reads scan only the latest
    snapshot and subsequent batches. ``finish`` applies per-batch transformations that streaming does not support.
    """

    stream: DataFrame
    folder: Folder
    keys: Sequence[str] = ()
    finish: Callable[[DataFrame], DataFrame] | None = None
    compact_every: int = 20

    def writer(self) -> DataStreamWriter:
        """Return the stream writer, ready to be started with any trigger."""
        stream_writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self.store_batch
        )
        return stream_writer.option(
            "checkpointLocation", (self.folder / "progress").path
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changed rows, and a snapshot if compaction is due."""
        target_path = self._part("rows", batch_id).path
        if self.finish:
            with scratch_tables(self.folder.spark) as store:
                self.finish(store(batch_df)).write.parquet(
                    target_path, mode="overwrite"
                )
        else:
            batch_df.write.parquet(target_path, mode="overwrite")
        snapshot = self._part("snapshots", batch_id)
        if (
            self.keys
            and (batch_id + 1) % self.compact_every == 0
            and not snapshot.is_complete()
        ):
            self.read().write.parquet(snapshot.path, mode="overwrite")

    def read(self) -> DataFrame:
        """Read the table as of the last fully written batch."""
        spark = self.folder.spark
        empty_df = create_small_df(spark, [], self.stream.schema)
        empty_df = self.finish(empty_df) if self.finish else empty_df
        snapshot_ids = sorted(
            int(name.partition("=")[2])
            for name in (self.folder / "snapshots").entries()
        )
        latest_snapshot_id = next(
            (
                batch_id
                for batch_id in reversed(snapshot_ids)
                if self._part("snapshots", batch_id).is_complete()
            ),
            -1,
        )
        incremental_batches = takewhile(
            Folder.is_complete,
            (
                self._part("rows", batch_id)
                for batch_id in count(latest_snapshot_id + 1)
            ),
        )
        partitions = {
            "snapshots": (
                [self._part("snapshots", latest_snapshot_id)]
                if latest_snapshot_id >= 0
                else []
            ),
            "rows": list(incremental_batches),
        }
        schema = StructType([*empty_df.schema.fields, StructField("batch", LongType())])
        stored_dfs = [
            spark.read.schema(schema)
            .option("basePath", (self.folder / subfolder).path)
            .parquet(*(f.path for f in folders))
            for subfolder, folders in partitions.items()
            if folders
        ]
        if not stored_dfs:
            return empty_df
        changes_df = union_all(stored_dfs).withColumn("batch", -F.col("batch"))
        return (
            first_per_key(changes_df, self.keys, "batch") if self.keys else changes_df
        ).drop("batch")

    def _part(self, subfolder: str, batch_id: int) -> Folder:
        return self.folder / subfolder / f"batch={batch_id}"
