"""Session construction and shared storage locations."""

from __future__ import annotations

import uuid
from contextvars import ContextVar
from types import TracebackType

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # The flat notice table and the outline view are wider than the default limit of 100 fields
    # for whole-stage code generation.
    "spark.sql.codegen.maxFields": "1000",
    "spark.ui.enabled": "false",
}

# Whether Spark removes a query's shuffle files as soon as the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "tenderlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on: UTC time zone, adaptive
    execution with skew-join splitting, and dynamic partition overwrite for year re-runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables, streaming checkpoints and default outputs below it, so
    that every executor can reach them and a lost executor never loses state."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return configured.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job below the shared folder; a fresh run id unless one is given."""
    return f"{shared_dir(spark)}/tenderlake/{job}/{run_id or uuid.uuid4().hex}"


class StoredTables:
    """The tables that :func:`materialize` stores within a ``with`` block of this thread. Once all
    that read them has been written, :meth:`remove` deletes them, and nothing else."""

    def __init__(self) -> None:
        self._made: list[str] = []

    def __enter__(self) -> StoredTables:
        self._outer = noting.set(self)
        return self

    def __exit__(self, kind: type[BaseException] | None, error: BaseException | None, trace: TracebackType | None) -> None:
        noting.reset(self._outer)

    def note(self, path: str) -> None:
        self._made.append(path)

    def remove(self, spark: SparkSession) -> None:
        while self._made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._made.pop())
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


noting: ContextVar[StoredTables | None] = ContextVar("noting", default=None)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder below the shared folder and return the table
    read back. A result used more than once is then computed once, and its lineage is cut: a
    lost executor later recomputes nothing before this point. The shuffle files of the write are
    freed with its end, so a job of many steps holds those of one step at a time."""
    spark = df.sparkSession
    path = job_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    if tables := noting.get():
        tables.note(path)
    return spark.read.parquet(path)
