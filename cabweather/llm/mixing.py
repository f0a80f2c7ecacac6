"""Mixing the sources of a corpus to target weights.

Each source gets a budget of words.  Whole passes over a source come first; what is left of
the budget is filled by weighted sampling without replacement (Efraimidis and Spirakis):
a document with quality weight w draws an exponential key of rate w, and the documents
with the smallest keys are taken until their sizes add up to the rest of the budget.

The keys are cut into bins.  Sums per bin show in which bin of a source the budget ends;
only the documents of that bin are put in order, so no source is sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabweather.llm.tables import documents, stored

BINS = 4096
WEIGHTS = (5.0, 2.0, 1.0)
MOST_PASSES = 3
SYMBOLS = "!\"#$%&*+/<=>@[\\]^_`{|}~0123456789"


def word_count(text: str) -> Column:
    """Words between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def plain_share(text: str) -> Column:
    """The share of characters that are neither digits nor symbols, at least 0.05: a cheap quality weight."""
    plain = F.try_divide(F.length(F.translate(text, SYMBOLS, "")), F.length(text))
    return F.greatest(F.coalesce(plain, F.lit(0.0)), F.lit(0.05))


def budgets(sizes: DataFrame, weight: Column, share: float = 1.0, most_passes: int = MOST_PASSES) -> DataFrame:
    """``sizes`` (one row per source, with ``source_size``) and each source's ``target``.

    ``share`` of all words is dealt out by ``weight``.  No target exceeds ``most_passes`` times
    its source; the excess goes to the others by weight.  Sources are ordered by the level at
    which they fill up, which gives the common level of the rest in one pass.
    """
    by_level = Window.orderBy(F.col("_cap") / F.col("_weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    before = {c: F.coalesce(F.sum(c).over(by_level), F.lit(0)) for c in ("_cap", "_weight")}
    left = F.sum("source_size").over(everything) * share - before["_cap"]
    return (sizes.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * most_passes)
            .withColumn("_level", left / (F.sum("_weight").over(everything) - before["_weight"]))
            .withColumn("target", F.least(F.col("_cap").cast("double"),
                                          F.max("_level").over(everything) * F.col("_weight")))
            .drop("_weight", "_cap", "_level"))


def repeating_weights(weights: tuple[float, ...] = WEIGHTS) -> Column:
    """The weights in turn, over the sources in order of their names, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))


def mix(docs: DataFrame, seed: int = 0, share: float = 1.0, quality: Column | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``: one row per input row.

    ``copies`` is how often the mix takes the document and ``taken`` the words that gives.  A
    source comes within half a document of its target.  The same rows and seed give the same
    mix.  NULL is a source of its own; a text without words has size 0 and follows its key.
    ``quality``, a positive column of ``docs``, weighs the documents within a source; without it
    the share of plain characters does.
    """
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) * F.lit(2.0**-53)
    weight = plain_share("text") if quality is None else F.greatest(F.coalesce(quality, F.lit(0.0)), F.lit(1e-6))
    drawn = stored(docs.select("doc_id", "source", word_count("text").alias("size"),
                               (-F.log(chance) / weight).alias("key"))
                   .withColumn("bin", F.floor((1 - F.exp(-F.col("key"))) * BINS).cast("int")), "mix-keys")
    bins = drawn.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    plan = (budgets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), repeating_weights(), share)
            .withColumn("passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
            .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
            .withColumnRenamed("source", "_source"))
    so_far = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (bins.withColumn("before", F.coalesce(F.sum("bin_size").over(so_far), F.lit(0)))
            .join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("source")
            .withColumnRenamed("bin", "_bin"))
    placed = drawn.join(bins, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bin") == F.col("_bin")))
    ends_here = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("bin_size") > F.col("rest"))
    in_bin = (Window.partitionBy("source", "bin").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("before") + F.coalesce(F.sum("size").over(in_bin), F.lit(0))
    chosen = (placed.where(~ends_here).withColumn("extra", F.col("before") < F.col("rest"))
              .union(placed.where(ends_here).withColumn("extra", start + F.col("size") / 2 <= F.col("rest"))))
    copies = F.col("passes") + F.col("extra").cast("int")
    return chosen.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
                         (F.col("size") * copies).alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the size of the corpus takes."""
    return mix(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def repeat_by_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it.

    Different texts under one id, or without one, are drawn one by one.  Rows with the same id and
    text are taken alike.
    """
    row = F.xxhash64("doc_id", F.col("doc_id").isNull(), "text")
    copies = (mix(docs.withColumn("doc_id", row)).where("copies > 0").groupBy(F.col("doc_id").alias("_mixed"))
              .agg(F.max("copies").alias("_copies")))
    taken = docs.join(copies, row == F.col("_mixed"))
    return (taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*[docs[c] for c in docs.columns]))
