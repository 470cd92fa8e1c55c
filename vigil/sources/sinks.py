"""Sinks: date-partitioned history tables with idempotent appends, and JSON
message output.

Each append to a history table carries a batch id; a batch id that is already
committed is not written again, so a replayed micro-batch adds no rows.  Each
write attempt has a folder of its own, partitioned by ``event_date``, and is
committed by a marker naming that attempt, so a failed write is retried instead
of losing the batch, and rows of an uncommitted attempt are never read.

Frequent appends leave many small files.  ``merge_history`` copies the rows of all
batches into one folder of few large files, and one more marker makes readers
change from the old folders to the new one.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigil.session import delete_folder


def write_partitioned(df: DataFrame, path: str, partition_col: str = "event_date", mode: str = "append") -> None:
    """Write ``df`` as Parquet partitioned by ``partition_col``.

    There is no shuffle by date: a date column has few values, so one task
    per date would make each day one task.  Each task sorts its own rows by
    the partition column instead, so it keeps one file open at a time and
    writes at most one file per date it holds.
    """
    (
        df.sortWithinPartitions(partition_col)
        .write.mode(mode)
        .partitionBy(partition_col)
        .parquet(path)
    )


MARKER_SCHEMA = "batch_id long, folder string, rows long, schema string, committed_at double"
MERGE_SCHEMA = "batch_id long, files string, merged_at double"
MERGED_SCHEMA = "batch_id long, folder string, schema string, files string"


def read_if_exists(spark, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if there is no such folder.  Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# Batches whose markers share a folder, so that looking one up costs the same however long the history is.
SPAN = 1000


def _batches(spark, path: str, batch_id: int | None = None) -> DataFrame:
    """The markers of all batches, or of the given one."""
    folder = f"{path.rstrip('/')}/_batches" + ("" if batch_id is None else f"/span={int(batch_id) // SPAN}")
    rows = read_if_exists(spark, folder, MARKER_SCHEMA)
    return rows if batch_id is None else rows.where(F.col("batch_id") == int(batch_id))


def _markers(spark, path: str, batch_id: int | None = None) -> DataFrame:
    """One row for each committed batch, or for the given one: its attempt, the rows' schema, and the folder ``files`` they are in now."""
    merged = read_if_exists(spark, f"{path.rstrip('/')}/_merges", MERGE_SCHEMA)
    if batch_id is not None:
        merged = merged.where(F.col("batch_id") == int(batch_id))
    first = _batches(spark, path, batch_id).groupBy("batch_id").agg(
        *[F.min_by(c, F.struct("committed_at", "folder")).alias(c) for c in ("folder", "schema")])
    now = merged.groupBy("batch_id").agg(F.max_by("files", F.struct("merged_at", "files")).alias("files"))
    return first.join(now, "batch_id", "left").withColumn("files", F.coalesce("files", "folder"))


def is_committed(spark, path: str, batch_id: int) -> bool:
    """Whether the history table at ``path`` holds the batch."""
    return not _batches(spark, path, batch_id).isEmpty()


def _mark(spark, path: str, batch_id: int, folder: str, rows: int, schema: str) -> None:
    marker = {"batch_id": F.lit(int(batch_id)).cast("long"), "folder": F.lit(folder), "rows": F.lit(int(rows)).cast("long"),
              "schema": F.lit(schema), "committed_at": F.lit(time.time())}
    spark.range(0, 1, 1, 1).select(*[value.alias(name) for name, value in marker.items()]).write.mode("append").parquet(
        f"{path.rstrip('/')}/_batches/span={int(batch_id) // SPAN}")


ATTEMPT_COL = "_attempt"
FILES_COL = "_files"

# Folders that this process wrote itself; no others are ever removed.
_MADE: set[str] = set()


def _folder(path: str, files: str) -> str:
    return f"{path.rstrip('/')}/{FILES_COL}={files}"


def _write_files(rows: DataFrame, path: str, files: str) -> None:
    """Write ``rows`` into the new folder ``files`` of the table, partitioned by date."""
    rows.write.partitionBy("event_date").parquet(_folder(path, files))
    _MADE.add(_folder(path, files))


def append_history(
    df: DataFrame,
    path: str,
    batch_id: int,
    time_col: str = "timestamp",
    retries: int = 3,
) -> bool:
    """Append ``df`` to the history table at ``path`` exactly once per ``batch_id``.

    Rows get ``event_date``, the UTC date of ``time_col``, and the id of the
    write attempt that produced them; its files are partitioned by
    ``event_date``.  The commit marker, written after the rows, names the
    attempt that holds the batch, and readers keep only committed attempts.
    Returns False when the batch was already committed (a replay).  A failed
    attempt is retried under a new id and its partial rows are never read.
    """
    spark = df.sparkSession
    if is_committed(spark, path, batch_id):
        return False
    last_error = None
    for attempt in range(retries):
        attempt_id = f"batch{int(batch_id)}-{uuid.uuid4().hex[:8]}"
        staged = df.withColumn("event_date", F.to_date(F.col(time_col))).withColumn(ATTEMPT_COL, F.lit(attempt_id))
        try:
            _write_files(staged.sortWithinPartitions("event_date"), path, attempt_id)
            _mark(spark, path, batch_id, attempt_id, -1, staged.schema.json())
            return True
        except Exception as exc:
            last_error = exc
            time.sleep(min(2**attempt, 10))
    raise RuntimeError(f"append of batch {batch_id} to {path} failed after {retries} attempts") from last_error


def append_batches(df: DataFrame, path: str, batch: Column, time_col: str = "timestamp") -> int:
    """Append many batches in one run, as when a stopped writer catches up, and return how many were new.

    ``batch`` is each row's batch id.  Every batch gets files and a marker of its
    own, as if it had come alone, and batches that are committed already are left out.
    """
    spark = df.sparkSession
    staged = df.withColumn("_batch", batch.cast("long")).join(
        F.broadcast(_batches(spark, path).select(F.col("batch_id").alias("_batch")).distinct()), "_batch", "left_anti")
    ids = [r["_batch"] for r in staged.select("_batch").distinct().collect()]
    if not ids:
        return 0
    run = uuid.uuid4().hex[:8]
    rows = staged.withColumn("event_date", F.to_date(F.col(time_col))).withColumn(
        ATTEMPT_COL, F.concat(F.lit("batch"), F.col("_batch"), F.lit(f"-{run}"))).drop("_batch")
    rows.withColumn(FILES_COL, F.col(ATTEMPT_COL)).sortWithinPartitions(FILES_COL, "event_date").write.mode(
        "append").partitionBy(FILES_COL, "event_date").parquet(path)
    folders = [f"batch{i}-{run}" for i in ids]
    _MADE.update(_folder(path, f) for f in folders)
    now, schema = time.time(), rows.schema.json()
    spark.createDataFrame([(i, f, -1, schema, now, i // SPAN) for i, f in zip(ids, folders)], f"{MARKER_SCHEMA}, span long").coalesce(
        1).write.mode("append").partitionBy("span").parquet(f"{path.rstrip('/')}/_batches")
    return len(ids)


def _with_places(spark, path: str, committed: DataFrame) -> DataFrame | None:
    """All rows of the committed batches, with the columns that say where they are; None if there is no batch."""
    newest = committed.orderBy(F.desc("batch_id")).first()
    if newest is None:
        return None
    schema = StructType.fromJson(json.loads(newest["schema"])).add(FILES_COL, "string")
    # One short row for each batch.
    places = F.broadcast(committed.select(F.col("folder").alias(ATTEMPT_COL), F.col("files").alias(FILES_COL)))
    return spark.read.schema(schema).parquet(path).join(places, [ATTEMPT_COL, FILES_COL], "left_semi")


def read_history_table(spark, path: str, batch_id: int | None = None) -> DataFrame:
    """Read back a history table written by ``append_history``: committed attempts only, of one batch if it is given."""
    committed = _markers(spark, path, batch_id)
    if batch_id is None:
        rows = _with_places(spark, path, committed)
        return None if rows is None else rows.drop(ATTEMPT_COL, FILES_COL)
    batch = committed.first()
    if batch is None:
        return None
    # Only the folder that holds the batch is listed, however long the history is.
    rows = spark.read.schema(StructType.fromJson(json.loads(batch["schema"]))).parquet(_folder(path, batch["files"]))
    return rows.where(F.col(ATTEMPT_COL) == batch["folder"]).drop(ATTEMPT_COL)


def merge_history(spark, path: str, rows_per_file: int = 2_000_000) -> int:
    """Merge the files of a history table, and return how many folders were merged into one.

    The merged folder has one file for every ``rows_per_file`` rows of a date, give
    or take one, however many appends there were.  A folder with more than twice
    the rows of all smaller ones together stays as it is, so merging often does not
    copy a long history each time.  Readers go on with the old files
    until a marker, written last and in one piece, names the new ones; a run that
    stops before it changes nothing.  Batches appended meanwhile stay as they
    are.  Merged batches remain committed, so a replay still adds no rows.
    """
    # The markers are read once, so that a batch committed meanwhile is not named without being copied.
    batches = _markers(spark, path).collect()
    if len({b["files"] for b in batches}) < 2:
        return 0
    committed = spark.createDataFrame(batches, MERGED_SCHEMA).coalesce(1)
    sizes = {r[FILES_COL]: r["count"] for r in _with_places(spark, path, committed).groupBy(FILES_COL).count().collect()}
    by_size = sorted({b["files"] for b in batches}, key=lambda f: sizes.get(f, 0))
    merging, total = 0, 0
    for i, files in enumerate(by_size):
        if i and sizes.get(files, 0) <= 2 * total:
            merging = i + 1
        total += sizes.get(files, 0)
    before = by_size[:merging]
    if not before:
        return 0
    committed = committed.where(F.col("files").isin(before))
    rows = _with_places(spark, path, committed).drop(FILES_COL)
    dates = rows.groupBy("event_date").agg(F.ceil(F.count("*") / rows_per_file).alias("_pieces")).collect()
    pieces = F.broadcast(spark.createDataFrame(dates, "event_date date, _pieces long"))
    spread = rows.withColumn("_row", F.monotonically_increasing_id()).join(
        pieces.withColumnRenamed("event_date", "_date"), F.col("event_date").eqNullSafe(F.col("_date"))).withColumn(
        "_piece", F.col("_row") % F.col("_pieces"))
    merged = f"merged-{uuid.uuid4().hex[:8]}"
    tasks = max(sum(d["_pieces"] for d in dates), 1)
    _write_files(spread.repartition(tasks, "event_date", "_piece").sortWithinPartitions("event_date").drop(
        "_row", "_date", "_pieces", "_piece"), path, merged)
    committed.select("batch_id", F.lit(merged).alias("files"), F.lit(time.time()).alias("merged_at")).write.mode(
        "append").parquet(f"{path.rstrip('/')}/_merges")
    return len(before)


def remove_merged(spark, path: str) -> list[str]:
    """Remove the folders whose rows were merged into another one, and return the names of those left.

    Call it when no reader is left that began before the merge.  Only folders
    that this process wrote are removed.  The others are no longer read; their names are
    returned for whoever looks after the storage.
    """
    batches = _markers(spark, path).collect()
    merges = read_if_exists(spark, f"{path.rstrip('/')}/_merges", MERGE_SCHEMA).select("files").distinct().collect()
    needed = {b["files"] for b in batches}
    left = []
    for files in sorted({b["folder"] for b in batches} | {m["files"] for m in merges}):
        folder = _folder(path, files)
        if files in needed:
            continue
        if folder not in _MADE:
            left.append(files)
            continue
        delete_folder(spark, folder)
        _MADE.discard(folder)
    return left


def to_json_messages(df: DataFrame, time_cols=("timestamp",)) -> DataFrame:
    """Encode each row as one JSON object in a ``value`` column.

    Timestamps become ISO-8601 UTC text with six fractional digits and a
    trailing Z; nulls are kept as JSON null.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in time_cols or field.dataType.typeName() == "timestamp":
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        cols.append(c.alias(field.name))
    return df.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("value"))
