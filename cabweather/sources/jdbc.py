"""Relational targets over JDBC.

The fact table is replaced in place: with ``truncate`` the target table is
emptied rather than dropped, so views that depend on it survive.  Rows are
sent in batches of ``batch_size`` per round trip, from every task in
parallel; ``num_partitions`` caps the number of concurrent connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

DEFAULT_BATCH = 10_000


def overwrite_table(df: DataFrame, url: str, table: str, batch_size: int = DEFAULT_BATCH,
                    num_partitions: int | None = None, properties: dict | None = None) -> int:
    """Replace the content of ``table`` with ``df``; returns rows written."""
    obs = Observation(f"jdbc_{table}")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if num_partitions:
        out = out.coalesce(num_partitions)
    w = (out.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
         .option("truncate", "true").option("batchsize", batch_size))
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()
    return obs.get["rows"]


def append_table(df: DataFrame, url: str, table: str, batch_size: int = DEFAULT_BATCH,
                 properties: dict | None = None) -> None:
    """Append ``df`` to ``table`` in batches."""
    w = (df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
         .option("batchsize", batch_size))
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def read_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
               lower: int | None = None, upper: int | None = None, partitions: int = 1,
               properties: dict | None = None) -> DataFrame:
    """Read ``table``; with ``partition_column`` the read is split into
    ``partitions`` parallel range queries."""
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", lower)
             .option("upperBound", upper).option("numPartitions", partitions))
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r.load()
