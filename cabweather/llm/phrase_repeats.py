"""Removal of byte passages that stand earlier in the corpus, by prefix-free parsing.

Every string of ``LENGTH`` bytes that also starts earlier is removed; the earliest stays.  Instead of
sorting all suffixes of the corpus, each text is parsed into phrases, and only the suffixes of
distinct phrases are looked at:

1. A rolling hash of ``GRAM`` bytes triggers a new phrase wherever its smallest value among
   ``REACH`` neighbouring places moves on.  A phrase is a run of strings around the same trigger,
   with all their bytes, so equal passages are parsed alike wherever they stand.
2. Equal phrases form the dictionary, each with the document where it stands first.  In every
   other place all strings of the phrase are repeats.
3. Strings of a dictionary phrase can also start in another phrase, at the edge of a passage.  All
   its strings share the bytes after the trigger.  So only phrases that have these bytes in common
   with another one are taken apart into their suffixes, and equal beginnings of suffixes are grouped.
4. Each document gets the phrases and suffixes that it is the first to hold.  With these and its own
   parse it knows which of its strings are repeats.

Only hashes and document ids are grouped, with one row for each task and phrase, so very many copies cost
little.  Strings are compared by two 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.llm.tables import documents, known_id, ship_package, stored, temporary
from cabweather.llm.words import buffers, mix, powers, prefix_sums

LENGTH = 100
GRAM = 12
REACH = 60
# Bytes of text parsed at once, and handled together.
PIECE = 1 << 18
SLICE = 1 << 22

U = np.uint64
_BYTE = np.random.default_rng(12).integers(0, 2**64, 256, dtype=U)
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass
class Phrases:
    """Phrases of consecutive texts: text, first byte, number of strings, and hashes of the whole and its core."""

    text: np.ndarray
    start: np.ndarray
    strings: np.ndarray
    whole: np.ndarray
    core: np.ndarray

    def take(self, which: np.ndarray) -> Phrases:
        return Phrases(*(getattr(self, f)[which] for f in self.__dataclass_fields__))


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * powers(len(sums), 0)[1][start])


def _pieces(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last byte of some whole texts, or of a part of a long one.

    A long text is cut at the same places whatever stands beside it.
    """
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + PIECE, "right")) - 1)
        begin, end = int(offsets[i]), int(offsets[j])
        for at in range(begin, max(end - LENGTH + 1, begin), PIECE):
            yield at, min(at + PIECE + LENGTH - 1, end)
        i = j


def parse(data: np.ndarray, offsets: np.ndarray) -> Phrases:
    """The phrases of the texts between consecutive ``offsets`` of ``data``; short texts have none."""
    found = []
    for at, last in _pieces(offsets):
        piece = data[at:last]
        sums = prefix_sums(_BYTE[piece], 0)
        place = np.arange(len(piece) - GRAM + 1)
        # The place fills the low bits, so the first of equal hashes is the smallest.
        least = (_hashes(sums, place, place + GRAM) >> U(20) << U(20)) | place.astype(U)
        width = 1
        while width * 2 <= REACH:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        if width < REACH:
            least = np.minimum(least[:width - REACH], least[REACH - width:])
        trigger = (least & U((1 << 20) - 1)).astype(np.int64)[:len(piece) - LENGTH + 1]
        new = np.append(True, trigger[1:] != trigger[:-1])
        edges = offsets[(offsets > at) & (offsets < at + len(trigger))] - at
        new[edges] = True
        start = np.flatnonzero(new)
        text = np.searchsorted(offsets, start + at, "right") - 1
        # A string ends within its text.
        end = np.minimum(np.append(start[1:], len(trigger)), offsets[text + 1] - at - LENGTH + 1)
        inside = end > start
        start, end, text = start[inside], end[inside], text[inside]
        core = trigger[start]
        found.append(Phrases(text, start + at - offsets[text], end - start, _hashes(sums, start, end + LENGTH - 1),
                             _hashes(sums, core, core + LENGTH - REACH + 1)))
    if not found:
        return Phrases(*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, U)] * 2)
    return Phrases(*(np.concatenate([getattr(p, f) for p in found]) for f in Phrases.__dataclass_fields__))


def suffixes(data: np.ndarray, offsets: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every string of ``phrases``: the phrase, the first byte in its text, and its hash."""
    phrase = np.repeat(np.arange(len(phrases.text)), phrases.strings)
    start = phrases.start[phrase] + np.arange(len(phrase)) - np.repeat(
        np.cumsum(phrases.strings) - phrases.strings, phrases.strings)
    at, value = offsets[phrases.text[phrase]] + start, np.empty(len(phrase), U)
    factors = powers(LENGTH, 1)[0]
    for i in range(0, len(at), 1 << 14):
        value[i:i + (1 << 14)] = _BYTE[data[at[i:i + (1 << 14), None] + np.arange(LENGTH)]] @ factors
    return phrase, start, mix(value)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of about ``SLICE`` bytes of text, with these bytes and the offsets of the texts."""
    for batch in batches:
        data, offsets = buffers(batch.column("text"))
        i = 0
        while i < len(batch):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE, "right")) - 1)
            yield batch.slice(i, j - i), data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
            i = j


def _of_text(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """``values`` changed by the number of their text, so that they are equal only within one text."""
    return values ^ mix(text.astype(U) + U(1))


def _first(values: np.ndarray) -> np.ndarray:
    """True at the first of equal values."""
    first = np.zeros(len(values), bool)
    first[np.unique(values, return_index=True)[1]] = True
    return first


def _listed(values: np.ndarray, text: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Which of ``values`` are in the list of their text."""
    held = lists.flatten().to_numpy(zero_copy_only=False).view(U)
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return np.isin(_of_text(values, text), _of_text(held, owner))


def _earliest(ids: np.ndarray, value: np.ndarray, core: np.ndarray) -> pa.RecordBatch:
    """One row for each value, with the smallest id.

    Rows stay in the order of the texts, where neighbours have the same core and id, and compress well.
    """
    order = np.argsort(ids, kind="stable")
    first = np.sort(order[np.unique(value[order], return_index=True)[1]])
    return pa.record_batch({"value": value[first].view(np.int64), "core": core[first].view(np.int64), "_id": ids[first]})


def _phrase_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in _slices(batches):
        found = parse(data, offsets)
        yield _earliest(batch.column("_id").to_numpy()[found.text], found.whole, found.core)


def _suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings of the phrases in ``shared``, each phrase once."""
    for batch, data, offsets in _slices(batches):
        found = parse(data, offsets)
        found = found.take(_listed(found.whole, found.text, batch.column("shared"))
                           & _first(_of_text(found.whole, found.text)))
        phrase, _, value = suffixes(data, offsets, found)
        yield _earliest(batch.column("_id").to_numpy()[found.text[phrase]], value, found.core[phrase])


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated bytes of each text as spans, and the bytes that are left."""
    for batch, data, offsets in _slices(batches):
        found = parse(data, offsets)
        new = _listed(found.whole, found.text, batch.column("phrases")) & _first(_of_text(found.whole, found.text))
        old = found.take(~new)
        mixed = found.take(new & _listed(found.whole, found.text, batch.column("shared")))
        phrase, start, value = suffixes(data, offsets, mixed)
        text = mixed.text[phrase]
        again = ~(_listed(value, text, batch.column("suffixes")) & _first(_of_text(value, text)))
        text = np.concatenate([old.text, text[again]])
        # Texts are moved apart by one byte, so that spans of neighbouring texts don't touch.
        begin = np.concatenate([old.start, start[again]]) + offsets[text] + text
        end = begin + np.concatenate([old.strings, np.ones(again.sum(), np.int64)]) + LENGTH - 1
        order = np.argsort(begin, kind="stable")
        begin, end, text = begin[order], np.maximum.accumulate(end[order]), text[order]
        opens = np.append(True, begin[1:] > end[:-1])[:len(begin)]
        closes = np.append(opens[1:], True)[:len(begin)]
        text = text[opens]
        begin, end = begin[opens] - offsets[text] - text, end[closes] - offsets[text] - text
        per_text = np.searchsorted(text, np.arange(len(batch) + 1))
        kept = []
        for i in range(len(batch)):
            own = slice(per_text[i], per_text[i + 1])
            edges = [0, *np.column_stack([begin[own], end[own]]).ravel().tolist(), int(offsets[i + 1] - offsets[i])]
            whole = data[offsets[i]:offsets[i + 1]]
            kept.append(b"".join(whole[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
        spans = pa.StructArray.from_arrays([pa.array(begin), pa.array(end)], ["from", "to"])
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": np.diff(offsets),
                               "spans": pa.ListArray.from_arrays(per_text.astype(np.int32), spans),
                               "kept": pa.array(kept, pa.binary())})


@contextmanager
def _shuffles_removed(spark: SparkSession):
    """Steps in here drop the files of their shuffles when their table is written."""
    usual = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, usual)


def earlier_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` of repeated bytes (``from``, ``to``) and the ``kept`` bytes of each row.

    Texts are taken as UTF-8, so a span can begin or end within a character.  A NULL text is empty, and
    texts under ``LENGTH`` bytes keep everything.  Documents are ordered by id; a row without an id has the
    place that a hash of its text gives.  Rows that share an id share their place: neither
    removes what both hold, but each loses what it repeats itself.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), known_id(id_col, text_col).alias("_id"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    found = "value long, core long, _id long"
    with _shuffles_removed(spark):
        with temporary(rows.select("_id", "text").mapInArrow(_phrase_rows, found)
                       .groupBy("value", "core").agg(F.min("_id").alias("_id")), "phrases") as phrases:
            shared = phrases.groupBy("core").agg(F.count("*").alias("n")).where("n > 1")
            firsts = stored(phrases.join(shared, "core", "left").groupBy("_id").agg(
                F.collect_list("value").alias("phrases"),
                F.collect_list(F.when(F.col("n").isNotNull(), F.col("value"))).alias("shared")), "first-phrases")
        with temporary(rows.select("_id", "text").join(firsts.where(F.size("shared") > 0).drop("phrases"), "_id")
                       .mapInArrow(_suffix_rows, found)
                       .groupBy("value", "core").agg(F.min("_id").alias("_id")), "suffixes") as suffixes_found:
            suffix = stored(suffixes_found.groupBy("_id").agg(F.collect_list("value").alias("suffixes")),
                            "first-suffixes")
    return rows.join(firsts, "_id", "left").join(suffix, "_id", "left").mapInArrow(
        _spans, "doc_id long, n_bytes long, spans array<struct<`from`: long, to: long>>, kept binary")


def without_earlier_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes and spans each document loses, and a digest of what is left."""
    made = earlier_passages(documents(spark, data_dir))
    return made.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
