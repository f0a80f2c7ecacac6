"""From raw documents to training tokens.

Stages, each working on all that the one before kept:

1. drop documents that the quality classifier rejects;
2. keep one document of each class of near-duplicates;
3. cut passages that occur more than once;
4. repeat or leave out documents so that the sources reach their target weights;
5. encode the texts, with the text that the ids decode to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabweather.llm import byte_bpe, mixing, near_duplicates, quality, repeats
from cabweather.llm.tables import documents, stored
from cabweather.sources.tables import read_table


def accepted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The classifier is trained on the labelled documents of the corpus in ``sf_dir``."""
    model = quality.train(documents(spark, sf_dir), read_table(spark, sf_dir, "labels"))
    return quality.drop_rejected(docs, model)


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return repeats.drop_repeats(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.repeat_by_mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return byte_bpe.tokenize(docs)


STAGES = [
    ("quality", accepted),
    ("near-duplicates", distinct),
    ("repeated passages", without_repeats),
    ("mixing", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is stored before the next stage."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
