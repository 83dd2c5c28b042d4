"""Upserts into a partitioned table: latest row wins, untouched parts stay, interrupted batches are mended."""

import shutil

import pytest

from contractflow.operators import merge

ORDER = ("at", "offset")


def _upsert(spark, table, rows, number):
    batch = spark.createDataFrame(rows, "id string, name string, at long, offset long")
    merge.upsert_latest(spark, table, batch, number, key="id", order=ORDER, parts=16)


def _rows(spark, table):
    return sorted(tuple(r) for r in spark.read.parquet(table).select("id", "name", "at", "offset").collect())


def _files(folder):
    return {p.relative_to(folder): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_only_touched_parts_are_written(spark, tmp_path):
    table = tmp_path / "customers"
    first = [(f"c-{i}", "a", 5, i) for i in range(200)]
    _upsert(spark, str(table), first + first[:50], 0)
    before = _files(table)
    assert len({p.parts[0] for p in before}) == 16 and len(before) == 16
    # A later row, an older one, a tie on time, and a repeat.
    _upsert(spark, str(table), [("c-1", "b", 6, 0), ("c-1", "old", 4, 9), ("c-1", "b", 6, 0)], 1)
    after = _files(table)
    assert len(before.items() - after.items()) == 1
    expected = {r[0]: r for r in first} | {"c-1": ("c-1", "b", 6, 0)}
    assert _rows(spark, str(table)) == sorted(expected.values())
    _upsert(spark, str(table), [("c-1", "b", 6, 0)], 1)
    _upsert(spark, str(table), [], 2)
    assert _rows(spark, str(table)) == sorted(expected.values())


def test_a_run_that_stops_while_parts_are_replaced(spark, tmp_path, monkeypatch):
    table = tmp_path / "customers"
    _upsert(spark, str(table), [(f"c-{i}", "a", 1, i) for i in range(100)], 0)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(merge, "remove_folder", stop)
        with pytest.raises(KeyboardInterrupt):
            _upsert(spark, str(table), [("c-7", "b", 2, 0)], 1)
    # The state after a stop between removing an old part and putting the new one in place.
    part = spark.read.parquet(str(table)).where("id = 'c-7'").first().part
    shutil.rmtree(table / f"part={part}")
    _upsert(spark, str(table), [("c-7", "b", 2, 0)], 1)
    assert [r[:2] for r in _rows(spark, str(table))] == sorted((f"c-{i}", "b" if i == 7 else "a") for i in range(100))
