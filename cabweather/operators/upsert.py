"""Keyed tables where the newest row wins.

Rows are merged by key: stored and incoming rows are unioned and reduced to one
row per key, keeping the row with the greatest ``order`` columns.  The reduction
is one aggregation (``max_by`` over a struct), partially aggregated per task, so
repeated keys never gather in one task.  Merging the same batch again keeps the
same winners, and so does any other split into batches.  Rows with a time in
their key are kept by month, and a merge rewrites only the months that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabweather.session import work_dir
from cabweather.sources.catalog import CatalogTable
from cabweather.sources.warehouse import Warehouse

PART = "key_part"


class KeyedTable(CatalogTable):
    """Rows keyed by ``key``, one column or several; the greatest ``order`` wins."""

    def __init__(self, warehouse: Warehouse, layer: str, name: str, key: str | tuple[str, ...],
                 order: tuple[str, ...]):
        table = warehouse.table(layer, name)
        super().__init__(table.spark, table.name, table.base)
        self.key = (key,) if isinstance(key, str) else tuple(key)
        self.order = order

    def read(self, parts=None) -> DataFrame:
        return super().read(parts).drop(PART)

    def merge(self, rows: DataFrame) -> None:
        """Merge ``rows``, which carry the key and the order columns.  A row with a NULL in its key is left out."""
        kinds = dict(rows.dtypes)
        times = [k for k in self.key if kinds[k].startswith("timestamp")]
        part = F.date_format(times[0], "yyyy-MM") if times else F.lit("all")
        work_dir(self.spark)
        # Read once: the batch may come from a stream or an expensive plan.
        incoming = rows.dropna(subset=list(self.key)).withColumn(PART, part).checkpoint()
        parts = [r[PART] for r in incoming.select(PART).distinct().collect()]
        union = incoming
        if self.exists():
            union = super().read(parts).unionByName(incoming)
        cols = union.columns
        best = (union.groupBy(*self.key)
                .agg(F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in self.order])).alias("_row"))
                .select(*[F.col("_row")[c].alias(c) for c in cols]))
        # A first batch without rows still gives the table its columns.
        if parts or not self.exists():
            self.replace_parts(best, PART, parts)
