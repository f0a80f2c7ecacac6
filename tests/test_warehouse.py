"""Published tables and views: names, contents after replacements, and sessions."""

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cabweather.operators import joins
from cabweather.plans import models, models_sql
from cabweather.sources.warehouse import Warehouse

from compare import duckdb_result, rows_of


def test_publication_lists_eight_objects_and_a_rerun_changes_nothing(spark, small_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = models.publish_warehouse(spark, small_dir, wh).toPandas()
    assert rows_of(first) == rows_of(duckdb_result(models_sql.PUBLISHED_OBJECTS_SQL, small_dir))
    assert rows_of(models.publish_warehouse(spark, small_dir, wh).toPandas()) == rows_of(first)


def test_views_follow_their_table_in_every_session(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.write(spark.range(3).withColumn("x", F.lit(1)), "processed_zone", "t")
    wh.publish_view("data_warehouse", "v", ("processed_zone", "t"), ["id"])
    def seen():
        return spark.newSession().table(wh.name("data_warehouse", "v")).count()
    assert seen() == 3
    wh.write(spark.range(5).withColumn("x", F.lit(1)), "processed_zone", "t")
    assert seen() == 5
    wh.write(spark.range(2).withColumn("x", F.lit(1)), "processed_zone", "t", mode="append")
    assert seen() == 7
    other = Warehouse(spark, str(tmp_path / "other"))
    assert not other.exists("processed_zone", "t")


def test_columns_may_change(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "it's"))
    wh.write(spark.range(3), "processed_zone", "t")
    wh.write(spark.range(3).withColumn("y", F.lit("a")), "processed_zone", "t")
    assert wh.read("processed_zone", "t").columns == ["id", "y"]


WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def watch_writers(spark, monkeypatch):
    """The files that a task may hold open at each write from now on.

    A task sorts its remaining rows once it holds that many open, so every part needs a file and one stays free.
    """
    seen, write = [], DataFrameWriter.parquet
    def watched(self, *args, **kwargs):
        seen.append(int(spark.conf.get(WRITERS)))
        return write(self, *args, **kwargs)
    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    return seen


def test_parts_are_written_side_by_side(spark, tmp_path, monkeypatch):
    before, seen = spark.conf.get(WRITERS), watch_writers(spark, monkeypatch)
    table = Warehouse(spark, str(tmp_path / "wh")).table("source_data", "t")
    rows = spark.range(90).withColumn("part", F.concat(F.lit("p"), F.col("id") % 3))
    table.replace_parts(rows, "part", ["p0", "p1", "p2"])
    assert seen == [4] and spark.conf.get(WRITERS) == before
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, rows.collect()))


def test_earlier_readers_keep_their_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.write(spark.range(3), "processed_zone", "t")
    before = wh.read("processed_zone", "t")
    wh.write(spark.range(8), "processed_zone", "t")
    assert (before.count(), wh.read("processed_zone", "t").count()) == (3, 8)


def test_fan_out_is_dealt_by_its_size(spark, small_dir):
    facts, weather = models.facts_and_weather(spark, small_dir)
    few = joins.spread(facts, weather, rows_per_task=1_000).rdd.getNumPartitions()
    many = joins.spread(facts, weather.union(weather), rows_per_task=1_000).rdd.getNumPartitions()
    assert 1 < few < many
    assert joins.spread(facts.limit(0), weather).count() == 0
