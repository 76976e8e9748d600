"""Read folders of Parquet files as streaming sources."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from yieldframe.domain import ROW_ID
from yieldframe.runtime import materialize
from yieldframe.sources.storage import Folder
from yieldframe.sources.tables import (
    Table,
    conform,
    needs_row_ids,
    read_raw,
    require_table_path,
)

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 2_000


def read_inbox(
    inbox: Folder, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files arriving in ``inbox`` using the table's declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        inbox.spark.readStream.schema(table.schema)
        .options(**options)
        .parquet(inbox.path)
    )


def replay(
    data_dir: str,
    table: Table,
    folder: Folder,
    columns: Sequence[str] = ("*",),
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table's ``columns`` in micro-batches, to backfill through the streaming code path.

    ``folder`` keeps a manifest of ingested files, so later calls add rows from new files exactly once. Streamed
    rows cannot be retracted, so a different source table or a modified or deleted file raises an error.

    A Parquet table with enough files is streamed in place, unless it needs row IDs. Any other table is first
    repartitioned and staged under ``folder``.
    """
    spark = folder.spark
    source_path = require_table_path(folder.spark, data_dir, table)
    raw_df = read_raw(spark, source_path)
    files_df = materialize(Folder(spark, source_path).files())
    file_count = files_df.count()
    source_metadata = folder.document("source", missing_ok=True)
    if source_metadata is None:
        in_place = (
            source_path.endswith(".parquet")
            and file_count >= num_batches
            and not needs_row_ids(raw_df, table)
        )
        folder.write_document(
            "source", source_metadata := {"from": source_path, "in_place": in_place}
        )
    if source_metadata["from"] != source_path:
        raise ValueError(
            f"{folder.path} holds the stream of {source_metadata['from']}; give {source_path} another output folder."
        )

    manifests = folder / "landed"
    load_id = sum((manifests / name).is_complete() for name in manifests.entries())
    new_files_df = files_df
    if load_id:
        ingested_files_df = manifests.table(str(load_id - 1))
        if not ingested_files_df.exceptAll(files_df).isEmpty():
            raise ValueError(
                f"Files of {source_path} were changed or removed; stream it into another output folder."
            )
        new_files_df = files_df.exceptAll(ingested_files_df)
    if not load_id or not new_files_df.isEmpty():
        if not source_metadata["in_place"]:
            new_rows_df = _select_file_rows(
                raw_df, table, new_files_df if load_id else None, load_id
            ).select(*columns)
            (folder / "inbox").write_table(
                str(load_id),
                new_rows_df.repartition(
                    max(num_batches, new_rows_df.rdd.getNumPartitions())
                ),
            )
        manifests.write_table(str(load_id), files_df)

    if source_metadata["in_place"]:
        return conform(
            _stream_in_batches(
                Folder(spark, source_path), raw_df, file_count, num_batches
            ),
            table,
        ).select(*columns)
    initial_load_df = (folder / "inbox").table("0")
    return _stream_in_batches(
        folder / "inbox" / "*",
        initial_load_df,
        len(initial_load_df.inputFiles()),
        num_batches,
    )


def _select_file_rows(
    raw_df: DataFrame, table: Table, files_df: DataFrame | None, load_id: int
) -> DataFrame:
    """Select rows from the files in ``files_df``, or all files if None. Generated IDs sort after earlier loads."""
    if files_df is not None:
        raw_df = raw_df.filter(
            F.col("_metadata.file_path").isin(files_df.select("path"))
        )
    if needs_row_ids(raw_df, table):
        raw_df = raw_df.withColumn(
            ROW_ID, F.monotonically_increasing_id() + (load_id << 50)
        )
    return conform(raw_df, table)


def _stream_in_batches(
    folder: Folder, template_df: DataFrame, file_count: int, num_batches: int
) -> DataFrame:
    files_per_batch = min(math.ceil(file_count / num_batches), MAX_FILES_PER_BATCH)
    return (
        folder.spark.readStream.schema(template_df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder.path)
    )


def process_available(writers: Sequence[DataStreamWriter]) -> None:
    """Run the streaming queries from their checkpoints until all available data is processed."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
