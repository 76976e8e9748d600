"""Spark session setup and helpers for checkpointing, partitioning and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

Store = Callable[[DataFrame], DataFrame]

CONCURRENT_ACTIONS = 8
# A scan with this many partitions per core is large enough that most partitions are non-empty.
SUFFICIENT_SPLITS = 4
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with AQE skew join handling, fair scheduling and automatic checkpoint cleanup."""
    builder = SparkSession.builder.appName("yieldframe").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.scheduler.mode": "FAIR",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.checkpoint.compress": "true",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            **(extra_conf or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="yieldframe-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{shared_folder(spark)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a scratch path that is deleted on application exit, and read it back.

    Unlike a checkpoint, the table is compressed, has size statistics and supports column pruning.
    """
    path = scratch_path(df.sparkSession)
    stored_df = _write_and_read(df, path)
    file_system, fs_path = hadoop_path(df.sparkSession, path)
    file_system.deleteOnExit(fs_path)
    return stored_df


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path in the shared checkpoint directory and delete it recursively on exit."""
    scratch_dir = scratch_path(spark)
    try:
        yield scratch_dir
    finally:
        file_system, fs_path = hadoop_path(spark, scratch_dir)
        file_system.delete(fs_path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a ``store`` variant that minimises disk usage for a long job's intermediate tables.

    Tables are written to a ``scratch_folder``. Each table's upstream shuffle files are released as soon as it is
    written, instead of waiting for garbage collection.
    """

    def store_intermediate(base_dir: str, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        cleanup_was_disabled = conf.get(_SHUFFLE_CLEANUP) == "false"
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            return _write_and_read(df, f"{base_dir}/{uuid.uuid4().hex}")
        finally:
            if cleanup_was_disabled:
                conf.set(_SHUFFLE_CLEANUP, "false")

    with scratch_folder(spark) as scratch_dir:
        yield partial(store_intermediate, scratch_dir)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores ahead of expensive per-row work.

    Partition count alone is unreliable, since a file with a single row group has only one non-empty split.
    The shuffle is skipped only for scans with at least one file per core or many splits per core.
    """
    if df.isStreaming:
        return df
    cores = parallelism(df)
    partitions = df.rdd.getNumPartitions()
    skip_shuffle = partitions >= SUFFICIENT_SPLITS * cores or (
        2 * partitions >= cores and len(df.inputFiles()) >= cores
    )
    return df if skip_shuffle else df.repartition(cores)


def run_in_parallel(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as fitted parameters or a report."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def get_option(options: Mapping[str, T], name: str, option_type: str) -> T:
    """Look up an option by name, raising a ``ValueError`` that lists the valid names if it is unknown."""
    if name not in options:
        raise ValueError(
            f"Unknown {option_type} {name!r}; choose from {sorted(options)}."
        )
    return options[name]
