"""Spark session helpers and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kassebog.errors import SettingsError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Optional tuning: clean up unreferenced checkpoints, reuse generated code across micro-batches,
# and skip call site capture when building plans.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session() -> SparkSession:
    """Return the active session, or create one with master and resources from ``spark-submit``."""
    builder = SparkSession.builder.appName("kassebog").config(map=RECOMMENDED_SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise SettingsError(
                f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
            )
        folder = tempfile.mkdtemp(prefix="kassebog-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/kassebog-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``df`` as Parquet, which allows column pruning and predicate pushdown."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_sum(
    df: DataFrame, *exprs: Column
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Return the checkpointed DataFrame and the sum of each expression, counting true as 1."""
    checkpointed = materialize(df)
    sums = checkpointed.agg(*(F.sum(expr.cast("bigint")) for expr in exprs)).collect()[
        0
    ]
    return checkpointed, *(value or 0 for value in sums)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that Spark can read it without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, func: Callable, items: Sequence, max_workers: int | None = None
) -> list:
    """Apply ``func`` to a few items in a thread pool, submitting their Spark jobs concurrently."""
    with ThreadPoolExecutor(max_workers or len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
