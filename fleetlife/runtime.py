"""Spark session utilities: configurable limits, shared temporary storage and concurrency."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlife.sources import files

_log = logging.getLogger(__name__)

# Spark local property holding the ID of a thread's innermost `temp_storage_scope`.
# `run_concurrently` propagates it to worker threads.
_TEMP_SCOPE_PROPERTY = "spark.fleetlife.scratchBlock"
# Directories created by `checkpoint` and `checkpoint_to_parquet` in each active scope.
_temp_dirs_by_scope: dict[str, list[str]] = {}

Item = TypeVar("Item")
Result = TypeVar("Result")


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit overridable in the Spark config. Limits affect query plans, never results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.setting, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.setting} must be at least 1, not {value}")
        return value


# Cycles of one engine processed per segment. Longer histories are split across tasks.
SEGMENT_CYCLES = ConfigurableLimit("spark.fleetlife.segmentCycles", 4096)
# Rows per task for ranking and cumulative aggregation. Larger tables are range-partitioned first.
SLICE_ROWS = ConfigurableLimit("spark.fleetlife.sliceRows", 1_000_000)
# Maximum row count for broadcasting a table of per-group statistics. Larger tables are shuffled.
MAX_BROADCAST_ROWS = ConfigurableLimit("spark.fleetlife.broadcastRows", 50_000)
# Target bucket size and minimum bucket count. An update rewrites entire buckets.
BUCKET_BYTES = ConfigurableLimit("spark.fleetlife.bucketBytes", 32 << 20)
TABLE_BUCKETS = ConfigurableLimit("spark.fleetlife.tableBuckets", 8)
# Maximum number of independent jobs, usually one per dataset, submitted concurrently.
MAX_CONCURRENT_JOBS = ConfigurableLimit("spark.fleetlife.concurrentJobs", 8)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`, which every executor can reach.

    Only a local session falls back to a temporary folder when the setting is absent.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="fleetlife-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output: str | None = None) -> str:
    """Return `output` if given, otherwise a unique path under the shared directory."""
    output_dir = output or f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"
    _log.info("Writing to %s", output_dir)
    return output_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    checkpointed = rows.checkpoint()
    if (temp_dirs := _get_active_temp_dirs(rows.sparkSession)) is not None:
        temp_dirs.append(
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
    return checkpointed


def checkpoint_to_parquet(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like `checkpoint`, but write Parquet to allow column pruning and predicate pushdown."""
    staging_dir = f"{get_shared_dir(rows.sparkSession)}/staged-{uuid.uuid4().hex}"
    if (temp_dirs := _get_active_temp_dirs(rows.sparkSession)) is not None:
        temp_dirs.append(staging_dir)
    rows.write.parquet(staging_dir, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def temp_storage_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's `checkpoint` and `checkpoint_to_parquet` files on exit, even on error.

    Data needed after the scope exits must be written elsewhere or collected. Scopes can be nested.
    They cover jobs started with `run_concurrently`, but not jobs on other threads.
    """
    sc = spark.sparkContext
    scope_id = uuid.uuid4().hex
    parent_scope_id = sc.getLocalProperty(_TEMP_SCOPE_PROPERTY)
    _temp_dirs_by_scope[scope_id] = []
    sc.setLocalProperty(_TEMP_SCOPE_PROPERTY, scope_id)
    try:
        yield
    finally:
        sc.setLocalProperty(_TEMP_SCOPE_PROPERTY, parent_scope_id)
        for temp_dir in _temp_dirs_by_scope.pop(scope_id):
            fs, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
            fs.delete(hadoop_path, True)


def _get_active_temp_dirs(spark: SparkSession) -> list[str] | None:
    return _temp_dirs_by_scope.get(
        spark.sparkContext.getLocalProperty(_TEMP_SCOPE_PROPERTY)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `job` for each item in a thread pool, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS.of(spark)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Convert local rows, such as fitted statistics, to an Arrow table with a given DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct_type))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so that reading it needs no Python workers."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name, using a balanced tree to keep plan analysis cheap."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))
