"""Exact medians of values that are nearly all different.

Counting each value doesn't shrink such data, and sorting it would put a whole
group into one task.  An approximate percentile with a bounded error gives a
narrow range that holds the middle.  Values below the range are only counted,
and only those within it are ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabweather.sources.warehouse import stored

# The approximation is off by at most one rank in ACCURACY.
ACCURACY = 10_000


def exact_medians(rows: DataFrame, keys: list[str], value: str, name: str = "median",
                  accuracy: int = ACCURACY) -> DataFrame:
    """``keys``, ``n`` and the median ``name`` of the non-NULL ``value`` of each group.

    For an even count it is the mean of the two middle values.  NULL is a key like
    any other.  ``rows`` is read twice, so store it if it is expensive.
    """
    rows = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    near = F.percentile_approx("_v", [0.5 - 2 / accuracy, 0.5 + 2 / accuracy], accuracy)
    ranges = stored(rows.groupBy(*keys).agg(F.count("*").alias("n"), near.alias("_near"))
                    .select(*[F.col(k).alias(f"_{k}") for k in keys], "n", F.col("_near")[0].alias("_low"),
                            F.col("_near")[1].alias("_high")), "median-ranges")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    within = F.when(F.col("_v") >= F.col("_low"), F.col("_v"))
    counts = (rows.join(ranges, same).where("_v <= _high").groupBy(*keys, "n", within.alias("_v"))
              .agg(F.count("*").alias("_times")))
    order = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_v"))
    last = F.sum("_times").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first_middle, second_middle = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1

    def at(rank):
        found = F.max(F.when((F.col("_last") >= rank) & (F.col("_last") - F.col("_times") < rank), F.col("_v")))
        return F.coalesce(found, F.raise_error(F.lit("median outside of its range")).cast("double"))

    return (counts.withColumn("_last", last).groupBy(*keys, "n")
            .agg(at(first_middle).alias("_a"), at(second_middle).alias("_b"))
            .select(*keys, "n", ((F.col("_a") + F.col("_b")) / 2).alias(name)))
