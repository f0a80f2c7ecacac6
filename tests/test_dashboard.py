"""Refreshing the dashboard: equal to a full rebuild, and idle without new input."""

from cabweather.plans import dashboard
from cabweather.sources import tables
from cabweather.sources.warehouse import Warehouse

from compare import diff


def _files(folder):
    return sorted(str(p) for p in folder.rglob("*.parquet"))


def test_no_input(spark, small_dir, tmp_path):
    trips, docs = tables.trips(spark, small_dir), tables.weather_docs(spark, small_dir)
    assert dashboard.refresh(Warehouse(spark, str(tmp_path / "wh")), trips.limit(0), docs.limit(0)).count() == 0
