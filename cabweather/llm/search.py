"""Exact BM25 search for the best documents of many long queries.

Documents are indexed in shards as they are read, without moving a text.  A shard is one row
of arrays: its terms, and for each term the documents that hold it and how often.  Document
frequencies and the mean length come from all shards, so scores do not depend on the
sharding, and the best of each shard merge into the exact best of all.

Within a shard, many queries are scored together.  The gains of its most frequent terms form a
full matrix, so one matrix product weighs them for all documents; the few documents of each other
term are added one by one.  The product is in single precision and only tells which documents can be
among the best.  Their scores are then summed exactly, so equal texts tie in whatever shard they are.

Shards are searched in turns, few at first and each time about eight times as many.  The k-th best
score of the turns before is the floor of the next: only documents that reach it matter.
So a query gets a few documents from each turn instead of k from every shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabweather.llm.tables import documents, id_and_text, stored
from cabweather.llm.words import U, Words, in_blocks, mix

K1, B = 1.2, 0.75
BEST = 10
SHARD_DOCS = 4096
#: Terms of a shard in its full matrix: at most so many, each held by one in ``HELD_BY`` documents or more.
FREQUENT, HELD_BY = 1024, 16
#: Queries that are scored together, and the terms they may have in all.
TOGETHER, TERMS_TOGETHER = 64, 1 << 16
#: Contributions are multiples of this, so that their sum doesn't depend on their order.
UNIT = 2.0 ** -30
#: (query, term) pairs that one pass over the index searches for.
PASS_PAIRS = 4_000_000
#: Stands for a NULL identifier in arrays.
NO_ID = np.iinfo(np.int64).min
INDEX = "turn int, docs binary, lengths binary, terms binary, firsts binary, places binary, repeats binary"
HITS = "query_id long, doc_id long, score double"

#: ASCII letters in lower case; other ASCII characters than letters and digits separate terms.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[[i for i in range(128) if not chr(i).isalnum()]] = 32


def terms_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, repeats), each term of a text once."""
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    order = np.lexsort((words.hashes, text))
    text, term = text[order], words.hashes[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (term[1:] != term[:-1]))[:len(text)])
    return text[new], term[new], np.diff(np.append(new, len(text)))


def turn_of(shard: int) -> int:
    """When a shard is searched, highest first: 0 for seven in eight, 1 for seven in eight of the rest, and so on."""
    drawn = int(mix(np.array([shard + 1], U))[0])
    return ((drawn & -drawn).bit_length() - 1) // 3


def _shard(number: int, docs: list, parts: list) -> pa.RecordBatch:
    place, term, repeats = (np.concatenate(x) for x in list(zip(*parts))[:3])
    order = np.argsort(term, kind="stable")
    terms, firsts = np.unique(term[order], return_index=True)
    arrays = {"docs": np.concatenate(docs), "lengths": np.concatenate([p[3] for p in parts]).astype(np.int32),
              "terms": terms, "firsts": np.append(firsts, len(term)).astype(np.int32),
              "places": place[order].astype(np.int32), "repeats": repeats[order].astype(np.int32)}
    return pa.record_batch({"turn": pa.array([turn_of(number)], pa.int32())}
                           | {k: pa.array([v.tobytes()], pa.binary()) for k, v in arrays.items()})


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    docs, parts, n = [], [], 0
    for batch in batches:
        for row, words in in_blocks(batch.column("text"), fold=FOLD):
            text, term, repeats = terms_of(words)
            parts.append((text + n, term, repeats, words.counts))
            docs.append(batch.column("doc_id").slice(row, len(words.counts)).fill_null(NO_ID).to_numpy())
            n += len(words.counts)
            if n >= SHARD_DOCS:
                yield _shard(number, docs, parts)
                docs, parts, n, number = [], [], 0, number + 1
    if n:
        yield _shard(number, docs, parts)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, words in in_blocks(batch.column("text"), fold=FOLD):
            text, term, _ = terms_of(words)
            yield pa.record_batch({"query_id": batch.column("doc_id").fill_null(NO_ID).take(pa.array(text + row)),
                                   "term": term.view(np.int64)})


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for terms, firsts in zip(batch.column("terms"), batch.column("firsts")):
            yield pa.record_batch({"term": np.frombuffer(terms.as_buffer(), np.int64),
                                   "n": np.diff(np.frombuffer(firsts.as_buffer(), np.int32))})


class Shard:
    """A shard ready to be searched, with contributions at the given mean length."""

    def __init__(self, row: dict, mean_length: float):
        kinds = {"docs": np.int64, "lengths": np.int32, "terms": U, "firsts": np.int32, "places": np.int32,
                 "repeats": np.int32}
        a = {k: np.frombuffer(row[k].as_buffer(), kind) for k, kind in kinds.items()}
        self.docs, self.terms, self.firsts, self.places = a["docs"], a["terms"], a["firsts"], a["places"]
        norm = (K1 * (1 - B + B * a["lengths"] / mean_length)).astype(np.float32)
        repeats = a["repeats"].astype(np.float32)
        self.gain = repeats * np.float32(K1 + 1) / (repeats + norm[self.places])
        held = np.diff(self.firsts)
        frequent = np.argsort(-held, kind="stable")[:FREQUENT]
        frequent = frequent[held[frequent] * HELD_BY >= len(self.docs)]
        self.column = np.full(len(held), -1)
        self.column[frequent] = np.arange(len(frequent))
        postings, column = _ranges(self.firsts[frequent], self.firsts[frequent + 1], np.arange(len(frequent)))
        self.full = np.zeros((len(self.docs), len(frequent)), np.float32)
        self.full[self.places[postings], column] = self.gain[postings]

    def best(self, firsts: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int,
             least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, document, score): the k best documents of each query that share a term and score ``least`` or more.

        The terms of query i are those from ``firsts[i]`` to ``firsts[i + 1]``.  Ties go by id.
        """
        n, size = len(least), len(self.docs)
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        at, weights, query = at[known], weights[known], np.repeat(np.arange(n), np.diff(firsts))[known]
        column = self.column[at]
        often, seldom = np.flatnonzero(column >= 0), np.flatnonzero(column < 0)
        weight = np.zeros((n, self.full.shape[1]))
        weight[query[often], column[often]] = weights[often]
        postings, term = _ranges(self.firsts[at[seldom]], self.firsts[at[seldom] + 1], seldom)
        others = np.bincount(query[term] * size + self.places[postings],
                             np.rint(weights[term] * self.gain[postings] / UNIT),
                             n * size).astype(float).reshape(n, size)
        near = weight.astype(np.float32) @ self.full.T + others * UNIT
        floor, new = least.copy(), np.flatnonzero(least == 0)
        if size > k and len(new):
            floor[new] = np.partition(near[new], size - k, axis=1)[:, size - k]
        query, place = np.nonzero((near > 0) & (near >= floor[:, None] * (1 - 1e-4)))
        score = others[query, place]
        for i in range(0, len(query), 4096):
            some = slice(i, i + 4096)
            score[some] += np.rint(weight[query[some]] * self.full[place[some]] / UNIT).sum(axis=1)
        score, docs = score * UNIT, self.docs[place]
        order = np.lexsort((docs, -score, query))
        rank = np.arange(len(order)) - np.searchsorted(query, query)
        order = order[(rank < k) & (score[order] >= least[query[order]])]
        return query[order], docs[order], score[order]


def _ranges(start: np.ndarray, end: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the given ranges one after the other, and the value of each one's range."""
    n = end - start
    return np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n), np.repeat(value, n)


def _groups(firsts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of queries to score together."""
    i, n = 0, len(firsts) - 1
    while i < n:
        j = min(i + TOGETHER, max(i + 1, int(np.searchsorted(firsts, firsts[i] + TERMS_TOGETHER, "right")) - 1))
        yield i, j
        i = j


def _search(queries, mean_length: float, k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, firsts, terms, weights, floors = queries.value
        floors = floors.copy()
        for batch in batches:
            for row in range(len(batch)):
                shard = Shard({c: batch.column(c)[row] for c in batch.schema.names}, mean_length)
                for i, j in _groups(firsts):
                    mine = slice(firsts[i], firsts[j])
                    query, docs, scores = shard.best(firsts[i:j + 1] - firsts[i], terms[mine], weights[mine], k,
                                                     floors[i:j])
                    # The k-th best of this shard is a floor for the next ones of the task.
                    last = np.flatnonzero(np.bincount(query, minlength=j - i) == k)
                    kth = scores[np.searchsorted(query, last, "right") - 1]
                    floors[i + last] = np.maximum(floors[i + last], kth)
                    yield pa.record_batch({"query_id": ids[i + query], "doc_id": docs, "score": scores})
    return run


def build_index(docs: DataFrame) -> DataFrame:
    """One row of arrays per shard; every row of ``docs`` is in one.  NULL is an empty text."""
    return stored(id_and_text(docs).mapInArrow(_index, INDEX), "search-index")


def search(index: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """``query_id``, ``rank``, ``doc_id``, ``score``: the k best documents of each query text.

    ``queries`` has ``doc_id`` and ``text``.  Each distinct term of a query counts once.
    Ties go to the smaller ``doc_id``.  A query without words, or whose words no document
    holds, has no rows; a query finds its own document if that is indexed.  Every indexed row
    is a document of its own, also under a repeated or NULL id; NULL comes before other ids.
    Queries that share an id, or have none, are one query with the terms of all.
    """
    spark = index.sparkSession
    lengths = index.select("lengths").mapInArrow(_lengths, "n long, words long")
    n, words = lengths.agg(F.sum("n"), F.sum("words")).first()
    terms = stored(id_and_text(queries).mapInArrow(_query_terms, "query_id long, term long").distinct(), "query-terms")
    frequency = (index.select("terms", "firsts").mapInArrow(_frequencies, "term long, n int")
                 .join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("n").alias("n")))
    weight = F.log(1 + (F.lit(n or 0) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = stored(terms.join(frequency, "term").select("query_id", "term", weight.alias("weight")), "query-weights")
    passes = weighted.count() // PASS_PAIRS + 1
    turns = sorted((r.turn for r in index.select("turn").distinct().collect()), reverse=True)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    found = spark.createDataFrame([], HITS)
    for i in range(passes):
        some = weighted.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == i).toArrow()
        ids, term = some["query_id"].to_numpy(), some["term"].to_numpy().view(U)
        order = np.lexsort((term, ids))
        query, firsts = np.unique(ids[order], return_index=True)
        parts = query, np.append(firsts, len(ids)), term[order], some["weight"].to_numpy()[order]
        floors, hits = np.zeros(len(query)), spark.createDataFrame([], HITS)
        for turn in turns:
            shared = spark.sparkContext.broadcast((*parts, floors))
            new = index.where(F.col("turn") == turn).drop("turn").mapInArrow(
                _search(shared, max(words or 0, 1) / max(n or 0, 1), k), HITS)
            hits = stored(hits.union(new).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                          .drop("rank"), "search-hits")
            if turn != turns[-1]:
                kth = hits.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(
                    F.col("n") == k).toArrow()
                floors[np.searchsorted(query, kth["query_id"].to_numpy())] = kth["least"].to_numpy()
        found = found.union(hits)
    known = {c: F.nullif(F.col(c), F.lit(int(NO_ID))).alias(c) for c in ("query_id", "doc_id")}
    return found.withColumn("rank", F.row_number().over(best)).select(
        known["query_id"], "rank", known["doc_id"], "score")


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        all_words = [int(np.frombuffer(x.as_buffer(), np.int32).sum(dtype=np.int64)) for x in batch.column("lengths")]
        yield pa.record_batch({"n": [len(x.as_buffer()) // 4 for x in batch.column("lengths")], "words": all_words})


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth document, the ten documents of the corpus that match its text best."""
    docs = documents(spark, data_dir)
    return search(build_index(docs), docs.where("doc_id % 100 = 0"))
