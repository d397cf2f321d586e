"""Per-document purchase-order totals kept up to date while order lines stream in.

The stream is a stateful aggregation (earliest creation, latest delivery, total gross value per
purchasing document) in update mode: every micro-batch emits the new totals of the documents it
changed. Each batch's changes are written to their own ``batch_id=<n>`` folder with overwrite,
so a batch replayed after a failure replaces itself instead of adding twice; the current table
is the latest change of every document. Every ``COMPACT_EVERY`` batches the change log is folded
into a snapshot, so reading the table costs the snapshot plus the recent batches, not the whole
history. Offsets, state, the change log and the snapshots all live under the
shared checkpoint folder, so a restart resumes where the last committed batch ended, without
losing or double-counting lines, and late lines of old documents simply update their totals.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tenderlake.session import shared_dir

TOTAL = DecimalType(28, 2)
# Change batches written between two snapshots of the output table.
COMPACT_EVERY = 20
CHANGES = ("purchasing_document string, min_created_on date, max_delivery_date date, "
           "full_orders_amount decimal(28,2), batch_id long")
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def totals_stream(lines: DataFrame) -> DataFrame:
    """The running totals per purchasing document of a stream of PO lines (null is one group)."""
    return lines.groupBy("purchasing_document").agg(
        F.min("created_on").alias("min_created_on"),
        F.max("delivery_date").alias("max_delivery_date"),
        F.sum("gross_order_value").cast(TOTAL).alias("full_orders_amount"))


def upsert_changes(changes_dir: str):
    """A ``foreachBatch`` sink writing each batch's changed documents to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(changes_dir))

    return write


def _listing(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """(child name, committed) for the child folders of ``folder``; committed folders hold the
    ``_SUCCESS`` marker a finished Spark write leaves."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        if status.isDirectory():
            path = status.getPath()
            out.append((path.getName(), fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))))
    return out


def latest_snapshot(spark: SparkSession, state_dir: str) -> tuple[int, str] | None:
    """(last batch folded in, folder) of the newest committed snapshot, if any."""
    snaps = [(int(name[len("upto="):].split("-")[0]), name) for name, done in
             _listing(spark, f"{state_dir}/snapshots") if done and name.startswith("upto=")]
    if not snaps:
        return None
    upto, name = max(snaps)
    return upto, f"{state_dir}/snapshots/{name}"


def current_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The output table: the newest snapshot updated with the changes of later batches, the
    latest change of every document winning; no rows if there was no change yet."""
    written = _listing(spark, f"{state_dir}/changes")
    changes = spark.read.schema(CHANGES).parquet(f"{state_dir}/changes") if written else spark.createDataFrame([], CHANGES)
    snapshot = latest_snapshot(spark, state_dir)
    if snapshot is not None:
        upto, path = snapshot
        folded = spark.read.parquet(path).withColumn("batch_id", F.lit(upto).cast("long"))
        changes = folded.unionByName(changes.where(F.col("batch_id") > F.lit(upto)))
    latest = changes.groupBy("purchasing_document").agg(
        F.max_by(F.struct("min_created_on", "max_delivery_date", "full_orders_amount"), "batch_id").alias("t"))
    return latest.select("purchasing_document", "t.*")


def compact(spark: SparkSession, state_dir: str, every: int = COMPACT_EVERY) -> None:
    """Fold the change log into a new snapshot once ``every`` batches have been written since the
    last one, so reading the table does not grow with the number of batches. Each snapshot gets
    a fresh folder; one left unfinished by a failure lacks its marker and is never read."""
    batches = [int(name[len("batch_id="):]) for name, _ in _listing(spark, f"{state_dir}/changes")
               if name.startswith("batch_id=")]
    if not batches:
        return
    newest = max(batches)
    snapshot = latest_snapshot(spark, state_dir)
    if newest - (snapshot[0] if snapshot else -1) < every:
        return
    table = current_totals(spark, state_dir)
    table.write.parquet(f"{state_dir}/snapshots/upto={newest}-{uuid.uuid4().hex}")


def valid_state(spark: SparkSession, source_dir: str, glob: str, state_dir: str) -> str:
    """The folder below ``state_dir`` whose state fits the files of the source.

    A state holds what it read. If one of those files has gone or changed, the table was written
    anew and a new state starts in a folder of its own; files that were added continue the old one."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(source_dir)
             .select("path", "length", "modificationTime"))
    numbers = [int(name.split("=")[1]) for name, _ in _listing(spark, state_dir) if name.startswith("generation=")]
    newest = max(numbers, default=0)
    folder = f"{state_dir}/generation={newest}" if newest else state_dir
    if "files" in dict(_listing(spark, folder)):
        read = spark.read.schema(files.schema).parquet(f"{folder}/files")
        if not read.join(files, files.columns, "left_anti").isEmpty():
            folder = f"{state_dir}/generation={newest + 1}"
        else:
            files = files.join(read, files.columns, "left_anti")
    files.write.mode("append").parquet(f"{folder}/files")
    return folder


def run_totals_stream(spark: SparkSession, source_dir: str, glob: str, state_dir: str,
                      max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Process every line file of ``source_dir`` matching ``glob`` that the checkpoint under
    ``state_dir`` has not seen yet, then return the current totals. All waiting files form one
    batch unless ``max_files_per_trigger`` asks for smaller ones. If a file that was read has gone
    or changed, all files are read into a new state."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    schema = spark.read.option("pathGlobFilter", glob).parquet(source_dir).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source_dir)
    state_dir = valid_state(spark, source_dir, glob, state_dir)
    changes_dir = f"{state_dir}/changes"
    query = (totals_stream(lines).writeStream.outputMode("update")
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .foreachBatch(upsert_changes(changes_dir)).trigger(availableNow=True).start())
    query.awaitTermination()
    compact(spark, state_dir, compact_every)
    return current_totals(spark, state_dir)


def po_totals_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the ``po_lines`` table of ``tables_dir`` into per-document totals.

    The default state folder is fixed per source folder, so running the job again resumes from
    its checkpoint and returns the same table."""
    if state_dir is None:
        key = hashlib.md5(tables_dir.rstrip("/").encode("utf-8")).hexdigest()
        state_dir = f"{shared_dir(spark)}/tenderlake/po_totals_stream/{key}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{tables_dir}/po_lines.parquet")
    in_parts = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    source, glob = (path.toString(), "*.parquet") if in_parts else (tables_dir, path.getName())
    return run_totals_stream(spark, source, glob, state_dir)
