"""Merged history tables: the same rows in fewer files, whatever happens in between."""

import glob

from pyspark.sql import functions as F

from vigil.session import fresh_folder
from vigil.sources import sinks


def _rows(spark, start, n):
    return spark.range(start, start + n).select("id", F.timestamp_seconds(F.col("id") * 3600).alias("timestamp"))


def _files(path, folders="*"):
    return len(glob.glob(f"{path.removeprefix('file:')}/_files={folders}/event_date=*/*.parquet"))


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def test_merge_keeps_rows_and_batches(spark):
    path = fresh_folder(spark, "merge")
    for batch in range(6):
        assert sinks.append_history(_rows(spark, batch * 8, 8), path, batch)
    assert sinks.merge_history(spark, path) == 6
    assert _ids(sinks.read_history_table(spark, path)) == list(range(48))
    assert sinks.remove_merged(spark, path) == []
    assert _files(path) == 2
    assert _ids(sinks.read_history_table(spark, path)) == list(range(48))
    assert _ids(sinks.read_history_table(spark, path, 3)) == list(range(24, 32))
    assert not sinks.append_history(_rows(spark, 0, 8), path, 0)
    assert sinks.merge_history(spark, path) == 0
    assert sinks.append_history(_rows(spark, 48, 8), path, 6)
    assert sinks.merge_history(spark, path) == 0  # The merged folder is far larger and stays.
    assert sinks.append_history(_rows(spark, 56, 24), path, 7)
    assert sinks.merge_history(spark, path) == 3
    sinks.remove_merged(spark, path)
    assert _files(path, "merged*") == _files(path)
    assert _ids(sinks.read_history_table(spark, path)) == list(range(80))


def test_many_batches_in_one_run(spark):
    path = fresh_folder(spark, "merge")
    sinks.append_history(_rows(spark, 10, 10), path, 1)
    assert sinks.append_batches(_rows(spark, 0, 50), path, F.col("id") / 10) == 4
    assert sinks.append_batches(_rows(spark, 0, 50), path, F.col("id") / 10) == 0
    assert not sinks.append_history(_rows(spark, 30, 10), path, 3)
    assert _ids(sinks.read_history_table(spark, path)) == list(range(50))
    assert _ids(sinks.read_history_table(spark, path, 4)) == list(range(40, 50))


def test_a_merge_that_stops_changes_nothing(spark, monkeypatch):
    path = fresh_folder(spark, "merge")
    for batch in range(2):
        sinks.append_history(_rows(spark, batch * 8, 8), path, batch)
    written = sinks._write_files

    def stop(*args):
        written(*args)
        raise InterruptedError

    monkeypatch.setattr(sinks, "_write_files", stop)
    try:
        sinks.merge_history(spark, path)
    except InterruptedError:
        pass
    monkeypatch.undo()
    sinks.remove_merged(spark, path)
    assert _ids(sinks.read_history_table(spark, path)) == list(range(16))


def test_folders_of_other_runs_are_left(spark, monkeypatch):
    path = fresh_folder(spark, "merge")
    for batch in range(2):
        sinks.append_history(_rows(spark, batch * 8, 8), path, batch)
    before = _files(path)
    monkeypatch.setattr(sinks, "_MADE", set())
    sinks.merge_history(spark, path)
    assert len(sinks.remove_merged(spark, path)) == 2
    assert _files(path, "batch*") == before
    assert _ids(sinks.read_history_table(spark, path)) == list(range(16))
