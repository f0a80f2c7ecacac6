"""Streaming loads over files landed by the test, with stops and restarts."""

import datetime as dt
import os

from cabweather.operators.upsert import KeyedTable
from cabweather.sources.warehouse import Warehouse
from cabweather.streaming import streams as S

from test_loads import _docs


def _land(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def test_category_counts_survive_restart(spark, tmp_path):
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    sink = Warehouse(spark, str(tmp_path / "wh")).table("data_warehouse", "counts")
    _land(_docs(spark, range(0, 3)), landing)
    S.category_counts(S.landed_docs(spark, landing), sink, ckpt).awaitTermination()
    _land(_docs(spark, range(3, 6)), landing)
    S.category_counts(S.landed_docs(spark, landing), sink, ckpt).awaitTermination()
    S.category_counts(S.landed_docs(spark, landing), sink, ckpt).awaitTermination()
    assert [tuple(r) for r in sink.read().collect()] == [("Clair", 6)]


def _batches(checkpoint):
    return len([p for p in (checkpoint / "commits").iterdir() if p.name.isdigit()])



def test_latest_per_hour_takes_small_files_at_once(spark, tmp_path):
    _docs(spark, range(0, 6)).repartition(6).write.parquet(str(tmp_path / "landing"))
    table = KeyedTable(Warehouse(spark, str(tmp_path / "wh")), "processed_zone", "latest", key="obs_hour",
                       order=("fetched_at", "doc_id"))
    S.latest_per_observation_hour(S.landed_docs(spark, str(tmp_path / "landing")), table,
                                  str(tmp_path / "ckpt")).awaitTermination()
    assert sorted(r.doc_id for r in table.read().collect()) == [2, 5]
    assert _batches(tmp_path / "ckpt") == 1



def test_categories_of_small_files_are_counted_in_one_batch(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), Warehouse(spark, str(tmp_path / "wh")).table("data_warehouse", "counts")
    _docs(spark, range(0, 6)).repartition(6).write.parquet(landing)
    S.category_counts(S.landed_docs(spark, landing), table, str(tmp_path / "by-size")).awaitTermination()
    S.category_counts(S.landed_docs(spark, landing, 1), table, str(tmp_path / "by-number")).awaitTermination()
    assert [tuple(r) for r in table.read().collect()] == [("Clair", 6)]
    assert _batches(tmp_path / "by-size") == 1 < _batches(tmp_path / "by-number")



def test_keyed_table_newest_wins_and_rerun_is_idempotent(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    schema = "k int, v string, t int"
    batch1 = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (None, "x", 9)], schema)
    batch2 = spark.createDataFrame([(1, "c", 2), (2, "old", 0), (3, "d", 2)], schema)
    KeyedTable(wh, "processed_zone", "kt", key="k", order=("t",)).merge(batch1)
    KeyedTable(wh, "processed_zone", "kt", key="k", order=("t",)).merge(batch2)
    t = KeyedTable(wh, "processed_zone", "kt", key="k", order=("t",))
    t.merge(batch2)
    assert sorted(tuple(r) for r in t.read().collect()) == [(1, "c", 2), (2, "b", 1), (3, "d", 2)]
    assert len(list((tmp_path / "wh" / "processed_zone" / "kt" / "rows").iterdir())) == 3


def test_folder_of_a_failed_write_is_ignored(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    t = KeyedTable(wh, "processed_zone", "kt", key="k", order=("t",))
    t.merge(spark.createDataFrame([(1, "a", 1)], "k int, v string, t int"))
    # A folder left by a write that stopped before the table was pointed at it.
    spark.createDataFrame([(1, "z", 9)], "k int, v string, t int").write.parquet(
        str(tmp_path / "wh" / "processed_zone" / "kt" / "rows" / "29990101-crashed" / "key_part=all"))
    assert [tuple(r) for r in t.read().collect()] == [(1, "a", 1)]
    t.merge(spark.createDataFrame([(1, "b", 2)], "k int, v string, t int"))
    assert [tuple(r) for r in t.read().collect()] == [(1, "b", 2)]


def test_merge_rewrites_only_touched_months(spark, tmp_path):
    t = KeyedTable(Warehouse(spark, str(tmp_path / "wh")), "processed_zone", "kt", key="k", order=("t",))
    schema = "k timestamp_ntz, t int"
    jan, feb = dt.datetime(2026, 1, 5), dt.datetime(2026, 2, 5)
    t.merge(spark.createDataFrame([(jan, 1), (feb, 1)], schema))
    t.merge(spark.createDataFrame([(feb, 2)], schema))
    assert sorted(tuple(r) for r in t.read().collect()) == [(jan, 1), (feb, 2)]
    folders = sorted((tmp_path / "wh" / "processed_zone" / "kt" / "rows").iterdir())
    assert [sorted(p.name for p in f.glob("key_part=*")) for f in folders] == \
        [["key_part=2026-01", "key_part=2026-02"], ["key_part=2026-02"]]
