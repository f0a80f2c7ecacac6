"""Reading the corpus tables and storing intermediate ones.

Steps whose result is read more than once, or that must survive a lost
executor without running Python again, are written as Parquet below the
shared folder of the session (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import cabweather
from cabweather.session import run_dir
from cabweather.sources.tables import read_table

BATCH_KEY, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return read_table(spark, data_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared work folder and read back."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` like :func:`stored`, but its files are deleted at the end of the ``with`` block."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def small_enough(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df``, a stored table of narrow rows, to be broadcast if it has at most ``rows`` rows.

    A larger one is joined by a shuffle of both sides.
    """
    return F.broadcast(df) if df.count() <= rows else df


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once a session, for functions that run there.

    Texts reach them in batches of ``BATCH_ROWS``, unless the session sets another size: Spark and
    Python both hold a copy of a batch for each running task.
    """
    if spark.conf.get(BATCH_KEY, None) is None:
        spark.conf.set(BATCH_KEY, BATCH_ROWS)
    sc, name = spark.sparkContext, "cabweather-package.zip"
    if name in sc._python_includes:
        return
    top = os.path.dirname(cabweather.__file__)
    path = os.path.join(tempfile.mkdtemp(prefix="cabweather-"), name)
    with zipfile.ZipFile(path, "w") as package:
        for folder, _, files in os.walk(top):
            for file in files:
                if file.endswith(".py"):
                    full = os.path.join(folder, file)
                    package.write(full, os.path.relpath(full, os.path.dirname(top)))
    sc.addPyFile(path)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: Column) -> DataFrame:
    """Just the identifier, the text (NULL as empty) and ``more``, whatever else ``docs`` holds."""
    ship_package(docs.sparkSession)
    return docs.select(*more, F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def known_id(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """The identifier, or a hash of the text where it is NULL, so that such rows are joined too."""
    return F.coalesce(F.col(id_col).cast("long"), F.xxhash64(F.lit(1), text_col))
