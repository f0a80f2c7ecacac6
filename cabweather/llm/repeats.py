"""Removal of passages that occur more than once in a corpus.

A window is ``WINDOW`` consecutive words of one document.  Every word covered by a window
whose words also stand at any other place, in the same document or another, is removed.

Repeated windows are found by letting the length of repeated runs grow:

1. A window is represented by its run of ``RUN`` words with the smallest hash, which is the
   same run wherever the window occurs.  Neighbouring windows mostly share it, so about one run
   in fourteen is counted.  Only runs that stand at two places go on.
2. Such a run is extended to the whole stretch of the windows it represents, up to twice a
   window less nine words.  Where that stretch is repeated, so are all its windows.
3. Where a run is repeated in different stretches, as at the edge of a passage, one of each
   kind is taken apart into its windows, and these are counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabweather.llm.tables import documents, known_id, ship_package, small_enough, stored
from cabweather.llm.words import Words, in_blocks

WINDOW = 35
RUN = 9
KEY = "_id long, _text_key long"
SPAN = f"{KEY}, _from int, n int"


def windows(words: Words) -> np.ndarray:
    """The first word of every window that lies within its text."""
    length = np.maximum(words.counts - WINDOW + 1, 0)
    text = np.repeat(np.arange(len(length)), length)
    return np.arange(len(text)) - np.repeat(np.cumsum(length) - length, length) + words.first[text]


def representatives(words: Words, starts: np.ndarray) -> np.ndarray:
    """For each window, the place of its run of ``RUN`` words with the smallest hash.

    The first of equal ones counts.  Neighbouring pairs are reduced in steps of doubled width.
    """
    if not len(starts):
        return starts
    run = words.runs(np.arange(len(words.hashes) - RUN + 1), RUN)
    least, width, places = np.arange(len(run)), 1, WINDOW - RUN + 1

    def lower(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(run[a] <= run[b], a, b)

    while width * 2 <= places:
        least = lower(least[:-width], least[width:])
        width *= 2
    return lower(least[starts], least[starts + places - width])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each representative run with the stretch of its windows: first word, length and hash."""
    number = TaskContext.get().partitionId() << 40
    for batch in batches:
        for row, words in in_blocks(batch.column("words")):
            starts = windows(words)
            at = representatives(words, starts)
            new = np.flatnonzero(np.append(True, at[1:] != at[:-1])[:len(at)])
            since, length = starts[new], np.diff(np.append(new, len(at))) + WINDOW - 1
            text = np.searchsorted(words.first, since, "right") - 1
            owner = pa.array(text + row)
            yield pa.record_batch({
                "_id": batch.column("_id").take(owner), "_text_key": batch.column("_text_key").take(owner),
                "_from": (since - words.first[text]).astype(np.int32), "n": length.astype(np.int32),
                "place": np.arange(number, number + len(new)), "run": words.runs(at[new], RUN).view(np.int64),
                "stretch": words.runs(since, length, 2).view(np.int64)})
            number += len(new)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the stretches listed for each text."""
    for batch in batches:
        for row, words in in_blocks(batch.column("words")):
            listed = batch.column("stretches").slice(row, len(words.counts))
            text = np.repeat(np.arange(len(listed)), np.diff(listed.offsets.to_numpy()))
            since, n, alone = (x.to_numpy(zero_copy_only=False) for x in listed.flatten().flatten())
            many = n - WINDOW + 1
            step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            text, since = np.repeat(text, many), np.repeat(since, many) + step
            owner = pa.array(text + row)
            yield pa.record_batch({
                "_id": batch.column("_id").take(owner), "_text_key": batch.column("_text_key").take(owner),
                "_from": since.astype(np.int32), "n": np.full(len(since), WINDOW, np.int32),
                "window": words.runs(since + words.first[text], WINDOW, 2).view(np.int64),
                "alone": np.repeat(alone, many)})


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping and adjoining stretches of each text as one."""
    for batch in batches:
        merged = []
        for stretches in batch.column("stretches").to_pylist():
            joined: list[list[int]] = []
            for s in sorted(stretches, key=lambda s: s["_from"]):
                if joined and s["_from"] <= joined[-1][0] + joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], s["_from"] + s["n"] - joined[-1][0])
                else:
                    joined.append([s["_from"], s["n"]])
            merged.append([{"_from": a, "n": n} for a, n in joined])
        yield pa.record_batch({"_id": batch.column("_id"), "_text_key": batch.column("_text_key"),
                               "stretches": pa.array(merged, batch.column("stretches").type)})


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """``_id``, ``_text_key``, ``stretches`` (first word, number of words) covered by repeated windows.

    ``texts`` has ``_id``, ``_text_key`` and the text as ``words``.
    """
    span = ["_id", "_text_key", "_from", "n"]
    runs = stored(texts.mapInArrow(_runs, f"{SPAN}, place long, run long, stretch long"), "repeat-runs")
    repeated = (runs.groupBy("run").agg(F.count("*").alias("_n"), F.min("stretch").alias("_a"),
                                        F.max("stretch").alias("_b")).where("_n > 1")
                .select("run", (F.col("_a") != F.col("_b")).alias("differ")))
    runs = stored(runs.join(repeated, "run"), "repeat-candidates")
    kinds = stored(runs.where("differ").groupBy("run", "stretch")
                   .agg(F.count("*").alias("_n"), F.min("place").alias("place")), "repeat-kinds")
    whole = runs.where("differ").join(kinds.where("_n > 1").select("run", "stretch"), ["run", "stretch"])
    apart = stored(runs.join(kinds.select("place", (F.col("_n") == 1).alias("alone")), "place")
                   .groupBy("_id", "_text_key").agg(F.collect_list(F.struct("_from", "n", "alone")).alias("stretches")),
                   "repeat-edges")
    some = texts.join(small_enough(apart.select("_id", "_text_key")), ["_id", "_text_key"], "left_semi")
    single = stored(some.join(apart, ["_id", "_text_key"])
                    .mapInArrow(_windows, f"{SPAN}, window long, alone boolean"), "repeat-windows")
    twice = single.groupBy("window").agg(F.count("*").alias("_n")).where("_n > 1").select("window")
    found = (runs.where("NOT differ").select(*span).union(whole.select(*span))
             .union(single.where("alone").join(twice, "window").select(*span)))
    return stored(found.groupBy("_id", "_text_key").agg(F.collect_list(F.struct("_from", "n")).alias("stretches"))
                  .mapInArrow(_join_up, f"{KEY}, stretches array<struct<_from: int, n: int>>"), "repeat-stretches")


def cut(words: Words, text: int, stretches: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the given (first word, number of words) and the number of words removed.

    The white space after a removed word goes with it, that before it stays.
    """
    lo, hi = words.first[text], words.first[text + 1]
    gone = np.zeros(hi - lo, bool)
    for start, n in stretches:
        gone[start:start + n] = True
    left = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
    data, at, kept = words.data, words.offsets[text], []
    for a, b in zip(left[::2], left[1::2]):
        kept.append(data[at:words.starts[lo + a]].tobytes())
        at = words.starts[lo + b] if lo + b < hi else words.ends[hi - 1]
    return b"".join([*kept, data[at:words.offsets[text + 1]].tobytes()]), int(gone.sum())


def _remove(text_col: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stretches = batch.column("_stretches")
            rest = [n for n in batch.schema.names if n != "_stretches"]
            for row, words in in_blocks(batch.column(text_col)):
                n = len(words.counts)
                part, removed = batch.slice(row, n), np.zeros(n, np.int64)
                texts = part.column(text_col)
                marked = np.flatnonzero(stretches.slice(row, n).is_valid().to_numpy(zero_copy_only=False))
                if len(marked):
                    texts = texts.to_pylist()
                    for i in marked:
                        spans = [(s["_from"], s["n"]) for s in stretches[row + int(i)].as_py()]
                        new, removed[i] = cut(words, i, spans)
                        texts[i] = new.decode()
                    texts = pa.array(texts, batch.schema.field(text_col).type)
                yield pa.record_batch({c: texts if c == text_col else part.column(c) for c in rest}
                                      | {"n_words": words.counts.astype(np.int64), "n_removed": removed})
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated windows cut from the text, and ``n_words``, ``n_removed``.

    Both counts refer to the input text; columns of these names in ``docs`` are replaced.
    A text shorter than a window, empty or NULL stays as it is.  All copies of a passage go,
    the first too.  A document may be left with an empty text.  One without an id is treated alike.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed")
    key = [known_id(id_col, text_col).alias("_id"), F.xxhash64(text_col).alias("_text_key")]
    found = repeated_stretches(docs.where(F.length(text_col) >= 2 * WINDOW - 1)
                               .select(*key, F.col(text_col).alias("words")))
    found = found.withColumnRenamed("stretches", "_stretches")
    marked = (docs.join(small_enough(found), (key[0] == found["_id"]) & (key[1] == found["_text_key"]), "left")
              .drop("_id", "_text_key"))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return marked.mapInArrow(_remove(text_col), schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and removed words of every document, and the digest of the words that stay."""
    kept = F.trim(F.regexp_replace("text", r"[ \t-\r]+", " "))
    return remove_repeats(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce(kept, F.lit("")), 256).alias("kept_sha256"))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated windows, with ``n_chars`` of the remaining text."""
    cleaned = remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(*docs.columns)
