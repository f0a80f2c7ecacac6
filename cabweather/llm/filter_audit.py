"""How the filters of a corpus overlap, and what each removes in every order of use.

The documents are read as a stream of files.  Each micro-batch adds to counters: documents for each
part of the corpus, set of filters that they fail, and label.  One filter drops repeated texts, all but
the one with the smallest id, and the smallest id so far can change with every file.  So the first
document of each text is kept as state.  When a smaller id arrives, the earlier document's count is taken
back from the documents that pass this filter, and the new one takes its place.

The counters hold all that is needed to replay every order of the filters.
"""

from __future__ import annotations

import itertools
import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.session import run_dir
from cabweather.sources.tables import read_table, table_path

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
# Micro-batches for a whole table.  Each reads the state once, so their number doesn't grow with the table.
BATCHES = 4
SPACE = r"[\x20\x09-\x0D]+"
LAST_ID = 2**63 - 1

# The document behind a count: its part, the filters that it fails (apart from E), and its labels.
WHO = "part string, mask int, good int, toxic int"
FIRST = f"first_id long, {WHO}"
CHANGE = f"{WHO}, change long"


def with_failures(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with ``name``: the filters that ``text`` fails, as bits in the order of ``FILTERS``.

    A: fewer than 50 words.  B: under 65 % of the words are distinct.  C: over 5 % of the characters are
    capitals A to Z.  D: any of ``#$%&*|``.  E, repeated texts, is not decided here.
    """
    docs = docs.withColumn("_words", F.array_remove(F.split(text, SPACE), ""))
    n, characters = F.size("_words"), F.length(text)
    capitals = characters - F.length(F.regexp_replace(text, "[A-Z]", ""))
    fails = [n < 50, 100 * F.size(F.array_distinct("_words")) < 65 * n, 100 * capitals > 5 * characters,
             F.col(text).rlike("[#$%&*|]")]
    bits = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))
    return docs.withColumn(name, bits).drop("_words")


def _texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text_key``, ``who``, and for each pair the number ``n`` of documents and their ``first_id``.

    Copies are counted before they move, so a text with very many of them costs a row for each task.
    """
    known = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    rows = with_failures(docs.select(F.col("doc_id").alias("_id"), F.coalesce("source", F.lit("")).alias("part"),
                                     F.coalesce("text", F.lit("")).alias("text")), "text", "mask")
    rows = rows.select("_id", "part", "mask", F.unhex(F.sha2("text", 256)).alias("text_key"))
    return (rows.join(known, "_id", "left")
            .groupBy("text_key", "part", "mask", F.coalesce("good", F.lit(0)).alias("good"),
                     F.coalesce("toxic", F.lit(0)).alias("toxic"))
            .agg(F.count("*").alias("n"), F.min(F.coalesce("_id", F.lit(LAST_ID))).alias("first_id")))


def _change(rows: DataFrame, who: str, mask: int, change: Column | int) -> DataFrame:
    """Rows for the counters: documents ``who`` counted ``change`` times more, with ``mask`` added."""
    return rows.select(*[F.col(who + c).bitwiseOR(mask).alias(c) if c == "mask" else F.col(who + c).alias(c)
                         for c in ("part", "mask", "good", "toxic")],
                       (F.lit(change) if isinstance(change, int) else change).cast("long").alias("change"))


def count_failures(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Read all of the stream ``docs`` and return the counters: ``part``, ``mask``, ``good``, ``toxic``, ``n``.

    Progress, state and counters are kept in ``folder``; a run that was stopped goes on there, and a
    later run adds the files that are new.  ``mask`` has a bit for each failed filter.  Every micro-batch
    reads the state, a narrow row for each text, so let a micro-batch be large.

    A NULL text is empty, a NULL part the empty part.  A NULL id comes after all others.  Of the copies
    that share the smallest id, one counts as the first.  If an id has several labels, each counts
    that any of them gives.  Other columns are ignored.
    """
    spark = docs.sparkSession

    def place(kind: str, batch: int) -> str:
        return os.path.join(folder, kind, f"batch-{batch}")

    def add(batch: DataFrame, number: int) -> None:
        # A batch that is repeated after a stop reads what was there before it, and replaces what it wrote.
        session = batch.sparkSession
        _texts(batch, labels).write.mode("overwrite").parquet(place("texts", number))
        texts = session.read.parquet(place("texts", number))
        document = F.struct("first_id", "part", "mask", "good", "toxic")
        earlier = (session.read.schema(f"text_key binary, first struct<{FIRST}>")
                   .parquet(*[place("first", i) for i in range(-1, number)])
                   .groupBy("text_key").agg(F.min("first").alias("before")))
        (texts.groupBy("text_key").agg(F.min(document).alias("first")).join(earlier, "text_key", "left")
         .where("before is null or first < before").write.mode("overwrite").parquet(place("first", number)))
        new = session.read.parquet(place("first", number))
        old = new.where("before is not null")
        # All copies count as repeated at first; then the first document is moved to those that are not.
        changes = (_change(texts, "", REPEATED, F.col("n"))
                   .union(_change(new, "first.", REPEATED, -1)).union(_change(new, "first.", 0, 1))
                   .union(_change(old, "before.", 0, -1)).union(_change(old, "before.", REPEATED, 1)))
        (changes.groupBy("part", "mask", "good", "toxic").agg(F.sum("change").alias("change"))
         .write.mode("overwrite").parquet(place("counters", number)))

    # Something to read before the first batch.
    spark.createDataFrame([], f"text_key binary, first struct<{FIRST}>").write.mode("overwrite").parquet(place("first", -1))
    spark.createDataFrame([], CHANGE).write.mode("overwrite").parquet(place("counters", -1))
    (docs.writeStream.foreachBatch(add).trigger(availableNow=True)
     .option("checkpointLocation", os.path.join(folder, "progress")).start().awaitTermination())
    return (spark.read.schema(CHANGE).parquet(os.path.join(folder, "counters", "batch-*"))
            .groupBy("part", "mask", "good", "toxic").agg(F.sum("change").alias("n")).where("n != 0"))


def interactions(counts: DataFrame) -> DataFrame:
    """What each filter does at each place of every order, for each part; zeros are listed too.

    ``kept`` documents pass this filter and all before it.  ``removed`` ones fail it first,
    ``redundant`` ones fail it but were removed before, and ``unique_fails`` fail no other filter.
    ``shapley`` is what the filter removes, summed over all orders.
    """
    steps = [{"filter_order": "".join(order), "step": i + 1, "bit": 1 << FILTERS.index(f),
              "before": sum(1 << FILTERS.index(g) for g in order[:i])}
             for order in itertools.permutations(FILTERS) for i, f in enumerate(order)]
    orders = len(steps) // len(FILTERS)
    step = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, bit: int, before: int>>")
    mask, fails = F.col("mask"), F.col("mask").bitwiseAND(F.col("bit")) != 0
    gone = mask.bitwiseAND(F.col("before")) != 0

    def total(condition: Column, times: Column | int = 1) -> Column:
        return F.sum(F.when(condition, F.col("n") * times).otherwise(0)).cast("long")

    # A document is removed by each of its failed filters in an equal share of the orders.
    share = F.lit(orders) / F.greatest(F.bit_count("mask"), F.lit(1))
    return (counts.select("*", F.inline(step)).groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"), total(mask == F.col("bit")).alias("unique_fails"),
        total(fails & ~gone & (F.col("good") == 1)).alias("good_lost"),
        total(fails & ~gone & (F.col("toxic") == 1)).alias("toxic_lost"),
        total(fails, share.cast("long")).alias("shapley")))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents, read as a stream of their files."""
    table = read_table(spark, data_dir, "documents")
    files = -(-len(table.inputFiles()) // BATCHES)
    # A stream takes a folder or a pattern; the braces make a pattern, which also fits a table of one file.
    docs = (spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max(files, 1))
            .parquet(table_path(data_dir, "{documents}")))
    return interactions(count_failures(docs, read_table(spark, data_dir, "labels"), run_dir(spark, "filter-audit")))
