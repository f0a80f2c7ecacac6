"""Near-duplicate documents by MinHash with and without weights, banding and exact verification.

1. A text becomes a set of shingles, runs of five words, weighted by
   ``1 + ln(repeats)``.  Each shingle sends arrivals of a Poisson process with its weight
   as rate to random registers; a register keeps the shingle that arrives first.  A shingle
   stops once it can no longer be first anywhere.  Two texts agree in a register with
   the probability Jaccard similarity of their weighted sets (ProbMinHash).  A text that
   repeats shingles also gets registers with all weights 1, where texts agree by their plain
   sets, however often each repeats a passage.  For other texts both are the same.
2. Registers are grouped into bands.  Texts with an equal band share a bucket.
3. Texts of a bucket are compared by their exact shingle sets and linked at a Jaccard
   similarity of 0.8 or more.  Linked texts form classes.

Copies with the same words are folded into one text before banding.  Buckets with the
same members are compared once.  A bucket with more than ``BLOCK`` texts is dealt into
blocks, and pairs of blocks are compared by separate tasks, so no task holds a whole
bucket and no pair of texts becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.llm.components import components
from cabweather.llm.tables import documents, id_and_text, small_enough, stored
from cabweather.llm.words import U, in_blocks, mix

SHINGLE = 5
BANDS, ROWS = 20, 6
SIMILARITY = 0.8
BLOCK = 1024
# Bytes of text whose shingles a Python worker holds at once.
PIECE = 1 << 18


def first_arrivals(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray,
                   texts: int, registers: int) -> np.ndarray:
    """The shingle that arrives first in each register, by text."""
    time = np.full(texts * registers, np.inf)
    first = np.zeros(texts * registers, U)
    now, step = np.zeros(len(shingle)), 0
    while len(shingle):
        step += 1
        draw = mix(shingle + U(step * 0x9E3779B97F4A7C15 % 2**64))
        now = now - np.log1p((draw >> U(11)) * -(2.0**-53)) / weight
        cell = text * registers + (mix(draw) % U(registers)).astype(np.int64)
        np.minimum.at(time, cell, now)
        won = time[cell] == now
        first[cell[won]] = shingle[won]
        alive = now < time.reshape(texts, registers).max(axis=1)[text]
        text, shingle, weight, now = text[alive], shingle[alive], weight[alive], now[alive]
    return first.reshape(texts, registers)


def weighted_shingles(words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle hash, repeats), each shingle of a text once, in order."""
    text, shingle = words.shingles(SHINGLE)
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    at = np.flatnonzero(new)
    return text[at], shingle[at], np.diff(np.append(at, len(text)))


def bands(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """The hash of each band, by text."""
    first = first_arrivals(text, shingle, weight, texts, BANDS * ROWS)
    band = np.tile(np.arange(1, BANDS + 1, dtype=U), (texts, 1))
    for register in range(ROWS):
        band = mix(band * U(31) + first[:, register::ROWS])
    return band


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, words in in_blocks(batch.column("text"), PIECE):
            n = len(words.counts)
            text, shingle, repeats = weighted_shingles(words)
            some, again = np.flatnonzero(words.counts), np.unique(text[repeats > 1])
            mine = np.isin(text, again)
            plain = bands(text, shingle, np.ones(len(text)), n)[some]
            weighted = bands(np.searchsorted(again, text[mine]), shingle[mine], 1 + np.log(repeats[mine]), len(again))
            owner = np.concatenate([some, again])
            band = np.concatenate([plain, weighted])[np.argsort(owner, kind="stable")]
            yield pa.record_batch({
                "row": batch.column("row").slice(row, n), "doc_id": batch.column("doc_id").slice(row, n),
                "key_a": words.runs(words.first[:-1], words.counts, 1).view(np.int64),
                "key_b": words.runs(words.first[:-1], words.counts, 2).view(np.int64),
                "bands": pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n) * BANDS)]).astype(np.int32),
                    band.ravel().view(np.int64)),
            })


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles as 32 bits: enough to tell those of a few texts apart."""
    for batch in batches:
        for row, words in in_blocks(batch.column("text"), PIECE):
            n = len(words.counts)
            text, shingle, _ = weighted_shingles(words)
            ends = np.searchsorted(text, np.arange(n + 1))
            yield pa.record_batch({
                "row": batch.column("row").slice(row, n),
                "shingles": pa.array([(shingle[a:b] >> U(32)).astype(np.uint32).tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
            })


def link(ids: np.ndarray, side: np.ndarray, sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each text the smallest id it is linked with, directly or through others.

    Only texts of different sides are compared, or all if there is one side.
    """
    sizes = np.array([len(s) for s in sets])
    code = np.unique(np.concatenate(sets), return_inverse=True)[1]
    at = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    root, one_side = np.arange(len(ids)), (side == side[0]).all()
    for i in np.flatnonzero(side == side[0]):
        if (root == root[0]).all():
            break
        mine = np.zeros(code.max() + 1, np.int64)
        mine[code[at[i]:at[i] + sizes[i]]] = 1
        shared = np.add.reduceat(mine[code], at)
        like = shared >= similarity * (sizes + sizes[i] - shared)
        if not one_side:
            like &= side != side[i]
        like[i] = True
        root[np.isin(root, root[like])] = root[i]
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, root, ids)
    return smallest[root]


def _compare(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    ids = table["row"].to_numpy()
    sets = [np.frombuffer(b.as_buffer(), np.uint32) for b in table["shingles"]]
    found = link(ids, table["side"].to_numpy(), sets, SIMILARITY)
    linked = found != ids
    return pa.table({"a": ids[linked], "b": found[linked]})


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a number for each row as ``_row``, since an id may be missing or occur twice."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "near-rows")


def first_row(row: str) -> Column:
    """The row with the smallest id; any row if no id is known."""
    return F.coalesce(F.min_by(row, "doc_id"), F.min(row))


def judged(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row``, ``doc_id``, ``class_id``, ``keep`` for each row of ``numbered``."""
    texts = id_and_text(rows, id_col, text_col, F.col("_row").alias("row"))
    worded = F.size("bands") > 0
    sketch = stored(texts.mapInArrow(_sketch, "row long, doc_id long, key_a long, key_b long, bands array<long>")
                    .withColumns({"key_a": F.when(worded, F.col("key_a")).otherwise(F.coalesce("doc_id", "row")),
                                  "key_b": F.when(worded, F.col("key_b"))
                                  .otherwise(F.col("doc_id").isNull().cast("long"))}), "near-sketch")
    copies = stored(sketch.groupBy("key_a", "key_b")
                    .agg(F.min("doc_id").alias("doc_id"), first_row("row").alias("node")), "near-copies")
    entries = (sketch.where(worded).join(copies.select(F.col("node").alias("row")), "row", "left_semi")
               .select("row", F.explode(F.array_distinct("bands")).alias("bucket")))
    member = F.xxhash64("row")
    buckets = (entries.groupBy("bucket")
               .agg(F.count("*").alias("n"), F.bit_xor(member).alias("x"),
                    F.sum(F.shiftright(member, 20)).alias("s"))
               .where("n > 1").groupBy("n", "x", "s").agg(F.min("bucket").alias("bucket")))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = stored(entries.join(buckets.select("bucket", blocks.alias("blocks")), "bucket")
                     .select("bucket", "row", "blocks",
                             F.pmod(F.xxhash64("row", F.lit(1)), "blocks").cast("int").alias("side")),
                     "near-buckets")
    candidates = stored(members.select("row").distinct(), "near-candidates")
    sets = (texts.join(small_enough(candidates), "row", "left_semi")
            .mapInArrow(_shingle_sets, "row long, shingles binary"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    links = (members.select("*", other)
             .select("bucket", "row", "side", F.least("side", "other").alias("i"),
                     F.greatest("side", "other").alias("j"))
             .join(sets, "row").groupBy("bucket", "i", "j").applyInArrow(_compare, "a long, b long"))
    grouped = (copies.join(components(links), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    classes = stored(grouped.groupBy("component")
                     .agg(F.min("doc_id").alias("class_id"), first_row("node").alias("first")), "near-classes")
    named = grouped.join(classes, "component").select("key_a", "key_b", "class_id", "first")
    return (sketch.join(named, ["key_a", "key_b"])
            .select("row", "doc_id", "class_id", (F.col("row") == F.col("first")).alias("keep")))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest id of the class), ``keep``: one row per input row.

    ``keep`` is true for one row of each class, one with the smallest id.  Texts with the
    same words in the same order are copies, also under one id.  Texts of fewer than five
    words are one shingle.  A text without words (NULL, empty, blank) is only a copy of those
    with its id.  Different texts under one id are different documents, and so are rows without
    an id; a class in which no row has an id has no ``class_id``.  Other columns are ignored.
    """
    return judged(numbered(docs.select(id_col, text_col)), id_col, text_col).drop("row")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near-duplicates, and whether it is the one to keep."""
    return near_duplicate_classes(documents(spark, data_dir))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class only."""
    rows = numbered(docs)
    kept = judged(rows).where("keep").select(F.col("row").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)
