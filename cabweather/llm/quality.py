"""Quality of documents from their words and from the sites they come from.

A classifier judges each document by itself.  Its verdicts are summed up by site, here the
source and within it the language, as Beta posteriors: a site with few documents stays
near its parent, a site with many speaks for itself.  How fast depends on how much the
sites of a level differ, which is estimated from all of them (empirical Bayes).  The odds
of a document are those of its words times those of its site against the whole corpus.

The classifier is a logistic regression on words and word endings that tell the labels
apart.  It is fitted on at most ``SAMPLE`` labelled documents; the site posteriors
use every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.llm.tables import documents, ship_package, stored
from cabweather.llm.words import U, Words, in_blocks, mix
from cabweather.sources.tables import read_table

SAMPLE = 8000
FEATURES = 1 << 20
TELLING = 400
LABELS = ("quality", "toxic")
SITE = ("source", "lang")


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs, each once: words, their last three bytes, and how much a text repeats words."""
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    ending = np.zeros(len(text), U)
    for back in (1, 2, 3):
        at = words.ends - back
        ending = ending * U(257) + np.where(at >= words.starts, words.data[np.maximum(at, 0)] + U(1), U(0))
    word = np.unique(text * FEATURES + (words.hashes % U(FEATURES)).astype(np.int64))
    end = np.unique(text * FEATURES + (mix(ending + U(1 << 40)) % U(FEATURES)).astype(np.int64))
    some = np.flatnonzero(words.counts)
    distinct = np.bincount(word // FEATURES, minlength=len(words.counts))[some]
    fresh = (8 * distinct / words.counts[some]).astype(np.int64) * 32 + np.log2(words.counts[some]).astype(np.int64)
    both = np.unique(np.concatenate([word, end, some * FEATURES + fresh]))
    return both // FEATURES, both % FEATURES


@dataclass
class Classifier:
    """Logistic regressions by label, over the features that tell the labels apart."""

    feature: np.ndarray
    weight: np.ndarray
    bias: np.ndarray

    def log_odds(self, words: Words) -> np.ndarray:
        text, feature = features(words)
        at = np.minimum(np.searchsorted(self.feature, feature), len(self.feature) - 1)
        known = self.feature[at] == feature
        return np.stack([b + np.bincount(text[known], w[at[known]], len(words.counts))
                         for w, b in zip(self.weight, self.bias)])


def fit(rows: list[np.ndarray], labels: np.ndarray) -> Classifier:
    """A classifier from the features of each sampled text and its labels (texts x labels).

    Features are chosen by how far their frequency differs between the values of a label.
    """
    if not len(rows):
        return Classifier(np.zeros(1, np.int64), np.zeros((labels.shape[1], 1)), np.zeros(labels.shape[1]))
    text = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature, code = np.unique(np.concatenate(rows), return_inverse=True)
    chosen = []
    for y in labels.T:
        n, share = np.bincount(code), y.mean()
        gap = np.abs(np.bincount(code, y[text]) - n * share) / np.sqrt(n * max(share * (1 - share), 1e-9) + 1)
        chosen.append(np.argsort(-gap, kind="stable")[:TELLING])
    kept = np.unique(np.concatenate(chosen))
    place = np.full(len(feature), -1)
    place[kept] = np.arange(len(kept))
    x = np.ones((len(rows), len(kept) + 1))
    x[:, :-1] = 0
    x[text[place[code] >= 0], place[code][place[code] >= 0]] = 1
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    weights = []
    for y in labels.T:
        w = np.zeros(x.shape[1])
        for _ in range(12):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + ridge, x.T @ (y - p) - ridge @ w)
            w += step
            if np.abs(step).max() < 1e-3:
                break
        weights.append(w)
    weights = np.array(weights)
    return Classifier(feature[kept], weights[:, :-1], weights[:, -1])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, words in in_blocks(batch.column("text")):
            n = len(words.counts)
            text, feature = features(words)
            ends = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
            yield pa.record_batch({"features": pa.ListArray.from_arrays(ends, feature)}
                                  | {c: batch.column(c).slice(row, n) for c in LABELS})


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier:
    """Fit on up to ``sample`` labelled documents, picked by a hash of their ids."""
    ship_package(docs.sparkSession)
    picked = (labels.select(F.col("doc_id").alias("_id"), *LABELS).dropna()
              .orderBy(F.xxhash64("_id"), "_id").limit(sample))
    rows = (docs.join(F.broadcast(picked), F.col("doc_id") == F.col("_id"))
            .select(F.coalesce("text", F.lit("")).alias("text"), *[picked[c].cast("int").alias(c) for c in LABELS])
            .mapInArrow(_features, "features array<long>, " + ", ".join(f"{c} int" for c in LABELS)).toArrow())
    rows = rows.combine_chunks()
    return fit([r.values.to_numpy() for r in rows["features"]],
               np.stack([rows[c].to_numpy() for c in LABELS], axis=1).astype(float))


def _judge(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [c for c in batch.schema.names if c != "text"]
            for row, words in in_blocks(batch.column("text")):
                part = batch.slice(row, len(words.counts))
                yield pa.record_batch({c: part.column(c) for c in rest}
                                      | dict(zip(LABELS, model.value.log_odds(words))))
    return run


def probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_posteriors(judged: DataFrame, label: str) -> tuple[DataFrame, float]:
    """What each site of the deepest level says about ``label``, and its share over all documents.

    ``_sum / _weight`` is the posterior share of a site, with the prior counted as documents.
    """
    p = probability(F.col(label))
    sites = judged.groupBy(*SITE).agg(F.count("*").alias("n"), F.sum(p).alias("s"))
    overall = sites.agg(F.sum("s") / F.sum("n")).first()[0]
    overall = min(max(overall if overall is not None else 0.5, 1e-6), 1 - 1e-6)
    parents, parent = None, F.lit(overall)
    for depth in range(1, len(SITE) + 1):
        level = sites.groupBy(*SITE[:depth]).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        if parents is not None:
            same = [level[c].eqNullSafe(parents[f"_{c}"]) for c in SITE[:depth - 1]]
            level, parent = level.join(parents, same), F.col("_parent")
        # Variance between sites beyond what documents drawn at random would show.
        spread = level.agg(F.sum(F.col("n") * (F.col("s") / F.col("n") - parent) ** 2
                                 - parent * (1 - parent)) / F.sum("n")).first()[0] or 0.0
        strength = min(max(overall * (1 - overall) / max(spread, 1e-9) - 1, 1.0), 1e6)
        parents = level.select(*[F.col(c).alias(f"_{c}") for c in SITE[:depth]],
                               (F.col("s") + strength * parent).alias("_sum"), (F.col("n") + strength).alias("_weight"),
                               (F.col("_sum") / F.col("_weight")).alias("_parent"))
    return parents.drop("_parent"), overall


def content() -> Column:
    """A hash of all that a verdict depends on: rows with the same text and site are judged alike."""
    return F.xxhash64(F.coalesce("text", F.lit("")), *[x for c in SITE for x in (F.col(c).isNull(), F.col(c).cast("string"))])


def judge(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id``, ``quality``, ``toxic`` (probabilities) and ``accepted``, one row per input row.

    ``content`` tells apart rows that share an id or have none.  A document's own evidence is taken out
    of that of its site, so it counts once.  A text without words has no evidence of its own beyond the average.  NULL is a site like
    any other.  ``docs`` needs ``doc_id``, ``text`` and the site columns; others are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    judged = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), content().alias("content"),
                                *[F.col(c).cast("string").alias(c) for c in SITE],
                                F.coalesce("text", F.lit("")).alias("text"))
                    .mapInArrow(_judge(shared), ", ".join(["doc_id long", "content long", *[f"{c} string" for c in SITE],
                                                           *[f"{c} double" for c in LABELS]])), "quality-evidence")
    result = judged
    for label in LABELS:
        sites, overall = site_posteriors(judged, label)
        others = (F.col("_sum") - probability(F.col(label))) / (F.col("_weight") - 1)
        result = (result.join(sites, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SITE])
                  .withColumn(label, probability(F.col(label) + odds(others) - odds(F.lit(overall))))
                  .drop("_sum", "_weight", *[f"_{c}" for c in SITE]))
    return result.select("doc_id", *LABELS, ((F.col("quality") >= 0.5) & (F.col("toxic") < 0.5)).alias("accepted"), "content")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and toxicity of every document, and whether it is good enough to train on."""
    docs = documents(spark, data_dir)
    return judge(docs, train(docs, read_table(spark, data_dir, "labels")))


def drop_rejected(docs: DataFrame, model: Classifier) -> DataFrame:
    """``docs`` without the rows that the classifier rejects, whatever their ids."""
    rejected = judge(docs, model).where("NOT accepted").select(F.col("doc_id").alias("_id"), F.col("content").alias("_content"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (content() == F.col("_content"))
    return docs.join(rejected, same, "left_anti")
