"""Whitening of embeddings: uncorrelated components of variance one.

Vectors are put on an integer grid first, which makes many of them equal.  Equal vectors form a
group.  The covariance counts each group once, or as often as it occurs; each distinct vector is
whitened once, and the result is joined back to all rows of its group.

The covariance is a matrix product per task over vectors centred on whole numbers near the mean.
Its sums are whole numbers too, so they don't depend on how the rows were distributed as long as
they stay below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.llm.tables import ship_package, stored
from cabweather.sources.tables import read_table

GRID = 256
COMPONENTS = 4
# Smallest share of the whole variance that a component needs to be used.
LEAST_SHARE = 1e-12


@dataclass
class Whitening:
    """A fitted transformation; ``axes`` has one unit column for each component."""

    n: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    @property
    def centre(self) -> np.ndarray:
        return np.array([s // self.n for s in self.sums], float)

    @property
    def offset(self) -> np.ndarray:
        """What the mean has beyond ``centre``, from 0 to below 1."""
        return np.array([s % self.n / self.n for s in self.sums])


def on_grid(vector: Column) -> Column:
    """Entries as whole multiples of 1 / ``GRID``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * GRID).cast("long"))


def usable(vector: Column) -> Column:
    """True for a vector without NULL, NaN or infinite entries."""
    return vector.isNotNull() & F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))


def _key(x: str) -> Column:
    return F.unhex(F.sha2(F.array_join(x, ","), 256))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    x = batch.column("x")
    return x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1).astype(float)


def fit(distinct: DataFrame, dims: int, weighted: bool = False, components: int = COMPONENTS) -> Whitening | None:
    """Means and principal axes of ``distinct``: vectors ``x`` with their number ``copies``.

    With ``weighted`` a vector counts ``copies`` times, else once.  None without vectors.
    """
    weight = F.col("copies") if weighted else F.lit(1).cast("long")
    n, *sums = distinct.agg(F.sum(weight), *[F.sum(F.col("x")[i] * weight) for i in range(dims)]).first()
    if not n:
        return None
    centre = np.array([s // n for s in sums], float)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            x = _matrix(batch) - centre
            w = batch.column("weight").to_numpy()
            total += (x * w[:, None]).T @ x
        i, j = np.triu_indices(dims)
        yield pa.record_batch({"i": i.astype(np.int32), "j": j.astype(np.int32), "product": total[i, j]})

    cells = (distinct.select("x", weight.alias("weight"))
             .mapInArrow(products, "i int, j int, product double")
             .groupBy("i", "j").agg(F.sum("product").alias("product")).collect())
    covariance = np.zeros((dims, dims))
    for i, j, product in cells:
        covariance[i, j] = covariance[j, i] = product / n
    rest = np.array([s % n / n for s in sums])
    covariance -= np.outer(rest, rest)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1]
    total = float(np.trace(covariance))
    used = int((variances[:components] > total * LEAST_SHARE).sum())
    axes = axes[:, :used]
    # The largest entry of an axis is positive, so that repeated runs give the same signs.
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(used)])
    return Whitening(int(n), [int(s) for s in sums], variances[:used], axes, total)


def _whitened(distinct: DataFrame, model: Whitening) -> DataFrame:
    """``key``, ``weight``, ``whitened`` and ``deviation`` of each distinct vector."""
    n, sums, centre, offset = model.n, np.array(model.sums, object), model.centre, model.offset
    scaled = model.axes / np.sqrt(model.variances)
    squares, axes = int((sums ** 2).sum()), scaled.shape[1]

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            values = (x - centre - offset) @ scaled
            whole = x.astype(np.int64)
            own = (whole.astype(object) ** 2).sum(1)
            common = whole.astype(object) @ sums
            far = [str(n * n * a - 2 * n * b + squares) for a, b in zip(own, common)]
            yield pa.record_batch({
                "key": batch.column("key"), "weight": batch.column("weight"),
                "whitened": pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * axes, values.ravel()),
                "deviation": pa.array(far, pa.string())})

    return (distinct.select(_key("x").alias("key"), "x", "weight")
            .mapInArrow(transform, "key binary, weight long, whitened array<double>, deviation string"))


def _identity_error(white: DataFrame, axes: int) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    w, value = F.col("weight"), [F.col("whitened")[i] for i in range(axes)]
    n, *means = white.agg(F.sum(w), *[F.sum(v * w) for v in value]).first()
    pairs = [(i, j) for i in range(axes) for j in range(i, axes)]
    sums = white.agg(*[F.sum((value[i] - means[i] / n) * (value[j] - means[j] / n) * w) for i, j in pairs]).first()
    return max(abs(s / n - (i == j)) for s, (i, j) in zip(sums, pairs))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS, weighted: bool = False) -> DataFrame:
    """``vectors`` whitened: ``id_col``, ``dims``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    ``whitened`` holds the first ``components`` components by falling variance and ``explained`` the
    share of the whole variance that each has.  Components without variance are left out.  ``n`` is
    the number of vectors fitted and ``deviation`` the exact sum of ``(n * x - sum of x)**2``.

    Rows whose vector is NULL, empty or holds NULL, NaN or infinite entries are dropped.  Vectors of
    different lengths are fitted apart, one length after the other.  Repeated rows and NULL ids each
    give a row of their own.  Where no vector differs from the mean, nothing is left to whiten and
    the arrays are empty.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = (vectors.select(F.col(id_col).alias("_id"), F.col(vector_col).alias("_vector"))
            .where(usable(F.col("_vector")) & (F.size("_vector") > 0))
            .select("_id", on_grid(F.col("_vector")).alias("x")))
    distinct = stored(rows.groupBy("x").agg(F.count("*").alias("copies")), "distinct-vectors")
    weight = F.col("copies") if weighted else F.lit(1).cast("long")
    made = None
    for (dims,) in distinct.select(F.size("x").alias("dims")).distinct().orderBy("dims").collect():
        same = distinct.where(F.size("x") == dims)
        model = fit(same, dims, weighted, components)
        white = stored(_whitened(same.withColumn("weight", weight), model), "whitened-vectors")
        used = model.axes.shape[1]
        error = _identity_error(white, used) if used else None
        part = white.select(
            "key", F.lit(dims).alias("dims"), F.lit(model.n).cast("long").alias("n"),
            F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened",
            F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
            .cast("array<double>").alias("explained"),
            F.lit(error).cast("double").alias("identity_error"))
        made = part if made is None else made.union(part)
    if made is None:
        return spark.createDataFrame([], (
            f"`{id_col}` {vectors.schema[id_col].dataType.simpleString()}, dims int, n long, deviation decimal(38,0), "
            "whitened array<double>, explained array<double>, identity_error double"))
    return rows.select("_id", _key("x").alias("key")).join(made, "key").drop("key").withColumnRenamed("_id", id_col)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each embedding and component.

    ``deviation`` is NULL where it exceeds a 64-bit integer.
    """
    white = whiten(read_table(spark, data_dir, "embeddings"))
    return white.select(
        "vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "c")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), "n", "deviation",
        F.col("c.whitened").alias("whitened"), F.col("c.explained").alias("explained"), "identity_error")
