"""Log-folder compaction and archive expiry.

Application logs live in one folder per day (``yyyyMMdd``) below a log
root. Compaction folds every folder older than an age into the archive of
its month (the folder name's first six characters), keeping every line with
the path of the file it came from, then hands the folders to the caller for
removal, only after the archive write has committed.

The archive is a Parquet dataset partitioned by ``bucket`` and written in
append mode. Beside it, two small tables note which run archived which folder,
and which of these folders have since gone. Files that come back at the path of
a folder that has gone are new, and all their lines are added. Where a folder
is still there, because its removal failed or nobody asked for it, its archived
lines are taken off its present ones, so a retry adds only what it gained
since. What has gone is read from a listing before and after each run, not
from what the removal claims, so removals may fail halfway, in any order.

Ages use file modification times from a metadata-only listing, read as
UTC wall-clock times so that they compare with the zone-free ``as_of``
whatever the session's time zone; the library never deletes a path itself.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditspark.functions.timefmt import DEFAULT_AS_OF, days_before, ts_literal
from auditspark.sinks.versioned import file_listing

COMPACTION_AGE_DAYS = 8
ARCHIVE_EXPIRY_DAYS = 366
BUCKET_LENGTH = 6

REPORT_SCHEMA = "bucket string, folders bigint, lines bigint"

# A run and a folder whose lines it archived.
NOTE_SCHEMA = "run_id string, folder string"

# Archive rows; ``bucket`` is the partition column and stays text (``202403``).
ARCHIVE_SCHEMA = "folder string, source_path string, line string, run_id string, bucket string"


def _ntz(c):
    return _ntz_of(F.col(c) if isinstance(c, str) else c)


def log_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Every line of the files below ``paths`` (folders), with its file and folder."""
    text = spark.read.text(paths if isinstance(paths, list) else [paths])
    return text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source_path"),
        F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1).alias("folder"),
    )


def folder_ages(spark: SparkSession, log_root: str) -> DataFrame:
    """Per day folder: its path and the newest modification time of its files.

    Reads file metadata only (a listing), never the lines.
    """
    files = file_listing(spark, log_root.rstrip("/"))
    parent = F.regexp_extract("path", r"^(.*)/[^/]+$", 1)
    return files.groupBy(parent.alias("folder_path")).agg(_ntz_max("modificationTime").alias("modified"))


def _ntz_max(c: str):
    return _ntz_of(F.max(F.col(c)))


def _ntz_of(instant):
    """A file-time instant as a zone-free UTC wall-clock time, whatever the session zone."""
    local = instant.cast("timestamp_ntz")
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), local)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The rows below ``path``, None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error) or "UNABLE_TO_INFER" in str(error):
            return None
        raise


def _not_archived(lines: DataFrame, kept: DataFrame) -> DataFrame:
    """``lines`` without as many equal lines of the same file as ``kept`` has."""
    counted = kept.groupBy("source_path", "line").agg(F.count(F.lit(1)).alias("_kept"))
    known = kept.select("source_path").distinct()
    again = lines.join(known, "source_path", "left_semi").groupBy("folder", "source_path", "line").agg(F.count(F.lit(1)).alias("_now"))
    more = again.join(counted, ["source_path", "line"], "left").withColumn("_new", F.col("_now") - F.coalesce("_kept", F.lit(0)))
    added = more.where(F.col("_new") > 0).select("line", "source_path", "folder", F.explode(F.array_repeat(F.lit(1), F.col("_new").cast("int"))))
    return lines.join(known, "source_path", "left_anti").unionByName(added.drop("col"))


def _present(spark: SparkSession, log_root: str, cutoff: dt.datetime) -> dict[str, bool]:
    """The folders that hold files now, and whether all of those are older than ``cutoff``."""
    try:
        return dict(folder_ages(spark, log_root).select("folder_path", F.col("modified") < ts_literal(cutoff)).collect())
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return {}
        raise


def _folder_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _note_gone(spark: SparkSession, archive_root: str, present: Iterable[str]) -> DataFrame:
    """Note archived folders that are no longer there; return those that still are (run_id, folder)."""
    notes = archive_root.rstrip("/")
    done, gone = (_stored(spark, f"{notes}-{kind}", NOTE_SCHEMA) for kind in ("archived", "removed"))
    there, waiting = set(map(_folder_name, present)), []
    if done is not None:
        # One short row for each run and folder that waits for its removal.
        open_notes = done if gone is None else done.join(gone, ["run_id", "folder"], "left_anti")
        waiting = [tuple(row) for row in open_notes.distinct().collect()]
    newly = [note for note in waiting if note[1] not in there]
    if newly:
        spark.createDataFrame(newly, NOTE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{notes}-removed")
    return spark.createDataFrame([note for note in waiting if note[1] in there], NOTE_SCHEMA)


@dataclass
class Compaction:
    report: DataFrame
    folders: list[str]


def compact_logs(
    spark: SparkSession,
    log_root: str,
    archive_root: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    age_days: int = COMPACTION_AGE_DAYS,
    remove: Callable[[list[str]], None] | None = None,
) -> Compaction:
    """Fold folders last modified before ``as_of - age_days`` into monthly archives.

    Folder ages come from a file listing; only the lines of old folders are
    read, once. Only folder paths reach the driver. Returns one report row
    per bucket (folders and lines compacted by this run) and the folders
    that may now be removed; ``remove`` is called with them after the
    archive write has committed.
    """
    cutoff = days_before(as_of, age_days)
    present = _present(spark, log_root, cutoff)
    waiting = _note_gone(spark, archive_root, present)
    old = sorted(path for path, is_old in present.items() if is_old)
    report = spark.createDataFrame([], REPORT_SCHEMA)
    if not old:
        return Compaction(report, old)
    run_id, names = uuid.uuid4().hex, [_folder_name(path) for path in old]
    months = sorted({name[:BUCKET_LENGTH] for name in names})
    todo = log_lines(spark, old)
    kept = _stored(spark, archive_root, ARCHIVE_SCHEMA)
    if kept is not None:
        kept = kept.where(F.col("bucket").isin(months)).join(F.broadcast(waiting), ["run_id", "folder"], "left_semi")
        todo = _not_archived(todo, kept)
    # Noted first: a run that fails from here on has at worst archived nothing.
    spark.createDataFrame([(run_id, name) for name in names], NOTE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{archive_root.rstrip('/')}-archived")
    (
        todo.select(F.substring("folder", 1, BUCKET_LENGTH).alias("bucket"), "folder", "source_path", "line", F.lit(run_id).alias("run_id"))
        .hint("rebalance", "bucket")
        .write.mode("append")
        .partitionBy("bucket")
        .option("compression", "zstd")
        .parquet(archive_root)
    )
    archive = _stored(spark, archive_root, ARCHIVE_SCHEMA)
    if archive is not None:
        written = archive.where(F.col("bucket").isin(months) & (F.col("run_id") == F.lit(run_id)))
        report = written.groupBy("bucket").agg(F.count_distinct("folder").alias("folders"), F.count(F.lit(1)).alias("lines"))
    if remove is not None:
        try:
            remove(old)
        finally:
            _note_gone(spark, archive_root, _present(spark, log_root, cutoff))
    return Compaction(report, old)


def archive_manifest(spark: SparkSession, archive_dir: str, glob: str = "*.zip") -> DataFrame:
    """``archive`` (file name) and ``modified`` of the archives in a folder."""
    return file_listing(spark, archive_dir, glob).select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("archive"),
        _ntz("modificationTime").alias("modified"),
        "path",
    )


def expired_archives(manifest: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, age_days: int = ARCHIVE_EXPIRY_DAYS) -> DataFrame:
    """Archives last written strictly before ``as_of - age_days``."""
    cutoff = ts_literal(days_before(as_of, age_days))
    return manifest.where(F.col("modified") < cutoff)


def expire_archives(
    manifest: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    age_days: int = ARCHIVE_EXPIRY_DAYS,
    remove: Callable[[list[str]], None] | None = None,
) -> DataFrame:
    """Report the expired archives (``archive``, ``modified``) and hand their paths to ``remove``.

    Only the expired entries reach the driver, one short row per archive
    file.
    """
    expired = expired_archives(manifest, as_of, age_days).select("archive", "modified", "path").collect()
    if remove is not None and expired:
        remove([r["path"] for r in expired])
    spark = manifest.sparkSession
    return spark.createDataFrame([(r["archive"], r["modified"]) for r in expired], "archive string, modified timestamp_ntz")
