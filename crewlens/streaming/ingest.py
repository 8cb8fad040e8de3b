"""Headcount exports loaded as they arrive in the landing folder (Structured Streaming).

The file source remembers, in the query's checkpoint, every file it has
handed to a micro-batch, so a restarted query neither loads a file twice nor
skips one.  Each micro-batch is parsed and typed exactly like the batch load
and written with ``write_headcount``, which replaces the (report date, file)
partitions it touches: if a batch is retried after a failure its rows
replace themselves instead of doubling.  Once the batches are committed,
loaded files are moved, unchanged, to an archive folder, and files that lack
a needed column to a folder of their own (best effort; the checkpoint is the
guarantee that no file loads twice).  To load a mended file, deliver it under
a new name.  File contents are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.sources import exports, writers


# Fixed schema of the binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _load_batch(table_dir: str, report_dir: str | None, loaded: list[str], rejected: list[str]):
    def load(batch: DataFrame, batch_id: int) -> None:
        files = batch.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "path")
        if files.isEmpty():
            return
        parsed = exports.parse_exports(files).persist()
        rows = exports.typed_records(parsed, F.lit(exports.load_time()))
        if report_dir is not None:
            exports.write_load_report(parsed, report_dir, f"batch-{batch_id:08d}")
        exports.write_headcount(rows, table_dir)
        incomplete = exports.header_check(parsed).where(F.size("missing") > 0)
        names = {r["file_name"] for r in incomplete.select("file_name").collect()}
        # one path per file of the batch (not its content): kept to move the files later
        for row in batch.select("path").collect():
            (rejected if row["path"].rsplit("/", 1)[-1] in names else loaded).append(row["path"])
        parsed.unpersist()

    return load


def ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    archive_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    report_dir: str | None = None,
    rejected_dir: str | None = None,
):
    """Load every export waiting in ``landing_dir`` that this checkpoint has not seen, then stop.

    Runs with ``availableNow``: all files present at start are processed (in
    as many micro-batches as ``max_files_per_trigger`` asks for) and the call
    returns.  Call it on a schedule.  Loaded files go to ``archive_dir``, and
    files that lack a needed column to ``rejected_dir``; without these folders
    they stay where they are.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(f"{landing_dir.rstrip('/')}/*.csv").select("path")  # the source then leaves the contents unread
    loaded: list[str] = []
    rejected: list[str] = []
    query = (
        stream.writeStream.foreachBatch(_load_batch(table_dir, report_dir, loaded, rejected))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if archive_dir:
        move_files(spark, loaded, archive_dir)
    if rejected_dir:
        move_files(spark, rejected, rejected_dir)
    return query


def move_files(spark: SparkSession, paths: list[str], target_dir: str) -> int:
    """Move files into ``target_dir`` (best effort) and return how many were moved.

    A file that is already gone, as after a retried batch, is skipped.
    """
    if not paths:
        return 0
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(target_dir)
    fs = target.getFileSystem(conf)
    fs.mkdirs(target)
    moved = 0
    for path in paths:
        src = jvm.org.apache.hadoop.fs.Path(path)
        try:
            if fs.exists(src) and fs.rename(src, jvm.org.apache.hadoop.fs.Path(target, src.getName())):
                moved += 1
        except Exception:
            continue
    return moved


def refresh_weekly_headcount(
    spark: SparkSession,
    landing_dir: str,
    headcount_dir: str,
    timecards: DataFrame,
    calendar: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    archive_dir: str | None = None,
    run_date=None,
    report_dir: str | None = None,
    rejected_dir: str | None = None,
) -> DataFrame:
    """The weekly chain: load new exports, rebuild the weekly report, replace its output.

    A second run without new files loads nothing (the checkpoint knows every
    file) and rebuilds the same report.
    """
    from crewlens.plans.headcount import stored_report_date, weekly_headcount

    ingest_stream(spark, landing_dir, headcount_dir, checkpoint_dir, archive_dir, report_dir=report_dir, rejected_dir=rejected_dir)
    headcount = exports.read_headcount(spark, headcount_dir)
    report = weekly_headcount(headcount, timecards, calendar, run_date, stored_report_date(headcount))
    writers.overwrite_table(report, output_dir)
    return spark.read.parquet(output_dir)
