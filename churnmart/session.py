"""Utilities for Spark session setup, shared storage and concurrent job execution."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, wraps
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
# The second setting applies only when AQE partition coalescing is enabled.
_PARTITION_COUNTS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)

# Target input size for tasks that sort or cache data, in rows and compressed bytes.
ROWS_PER_TASK = 250_000
BYTES_PER_TASK = 16 * 1024 * 1024

# These settings are optional and do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Larger methods are not JIT-compiled, so those stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Micro-batches and restarted streams rerun the same plans and can reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "churnmart") -> SparkSession:
    """Get or create a UTC Spark session. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
    return builder.config("spark.sql.session.timeZone", "UTC").getOrCreate()


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize the expressions returned by ``build``, keyed by SparkContext and arguments.

    Building an expression over all 21 columns takes about a thousand JVM calls.
    """
    cached_build = cache(lambda sc, *args: build(*args))

    @wraps(build)
    def wrapper(*args) -> T:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def shared_folder(spark: SparkSession) -> str:
    """Return the directory that is shared by all executors and survives executor loss.

    Local mode falls back to a temporary directory if none is configured. The setting is required
    on a cluster, where that fallback would silently write data to each node's local disk.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="churnmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage for a run without an output root."""
    path = f"{shared_folder(spark)}/churnmart/{label}-{uuid.uuid4().hex}"
    logger.info("working in %s", path)
    return path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so executor loss cannot change the result."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to Parquet in shared storage and read it back.

    Shuffle files are no longer needed after the write, so they are cleaned up immediately.
    """
    spark = frame.sparkSession
    path = new_workspace(spark, label)
    original_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, original_cleanup)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` until the context exits. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def repartition_evenly(frame: DataFrame, *by: Column, waves: int = 1) -> DataFrame:
    """Repartition a scan evenly unless it already has at least ``waves`` partitions per core."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    tasks = frame.rdd.getNumPartitions()
    return frame.repartition(max(cores, tasks), *by) if tasks < waves * cores else frame


def repartition_by_row_count(frame: DataFrame, rows: int) -> DataFrame:
    """Repartition to a multiple of the core count, targeting ``ROWS_PER_TASK`` rows or fewer each.

    Falls back to :func:`repartition_evenly` if ``rows`` is at most ``ROWS_PER_TASK`` per core.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    waves = -(-rows // (cores * ROWS_PER_TASK))
    return frame.repartition(waves * cores) if waves > 1 else repartition_evenly(frame)


@contextmanager
def small_tasks(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Temporarily cap partition sizes so that task count scales with input size.

    Customer rows expand to about 20x their Parquet size in a sort, so Spark's default 128 MB
    partitions need gigabytes of memory. Scan and shuffle partitions target ``BYTES_PER_TASK``
    instead, with a minimum of one Parquet row group. Shuffles start with enough partitions for
    ``rows`` rows, with or without AQE. Stricter settings are preserved, so contexts can be nested.
    """
    old_conf = {
        key: spark.conf.get(key, None) for key in (*_TASK_SIZES, *_PARTITION_COUNTS)
    }
    overrides = {
        key: BYTES_PER_TASK
        for key in _TASK_SIZES
        if old_conf[key] is None or _parse_bytes(old_conf[key]) > BYTES_PER_TASK
    }
    min_partitions = -(-rows // ROWS_PER_TASK)
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    overrides |= {
        key: min_partitions
        for key in _PARTITION_COUNTS
        if min_partitions > int(old_conf[key] or default_partitions)
    }
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in overrides:
            if old_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old_conf[key])


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small driver-side result, such as model weights.

    Using Arrow embeds the rows in the plan; a plain list would start Python workers.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets small jobs share the cluster instead of queueing. Waits for all actions to finish
    before returning or raising.
    """
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]
