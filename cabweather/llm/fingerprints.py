"""Fingerprints of documents: the shingle hashes below a fixed share of all hash values.

A shingle is kept or not by its hash alone.  So a fingerprint grows with its document, the
fingerprint of a merged text is the union of the parts', and the share of a short document
that a very long one contains can be read off the two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabweather.llm.tables import ship_package
from cabweather.llm.words import U, in_blocks

SHINGLE = 5
#: One in so many hashes is kept.
ONE_IN = 8


def _kept(texts: pa.Array, one_in: int) -> pa.Array:
    parts = [pa.array([], pa.list_(pa.int64()))]
    for _, words in in_blocks(texts):
        text, shingle = words.shingles(SHINGLE)
        least = np.full(len(words.counts), np.iinfo(U).max)
        np.minimum.at(least, text, shingle)
        low = (shingle <= U((2**64 - 1) // one_in)) | (shingle == least[text])
        text, shingle = text[low], shingle[low]
        order = np.lexsort((shingle, text))
        text, shingle = text[order], shingle[order]
        new = np.append(True, (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1]))[:len(text)]
        ends = np.searchsorted(text[new], np.arange(len(words.counts) + 1)).astype(np.int32)
        parts.append(pa.ListArray.from_arrays(ends, shingle[new].view(np.int64)))
    return pa.concat_arrays(parts)


def _add(columns: dict[str, str], one_in: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = {c: batch.column(c) for c in batch.schema.names if c not in columns}
            yield pa.record_batch(rest | {new: _kept(batch.column(old), one_in) for old, new in columns.items()})
    return run


def fingerprint(df: DataFrame, columns: dict[str, str], one_in: int = ONE_IN) -> DataFrame:
    """``df`` with text columns replaced by their fingerprints, sorted arrays of hashes.

    ``columns`` maps the text columns to the new names.  The smallest hash is always kept, so a
    text with words never has an empty fingerprint; one without words (or NULL) has.
    """
    ship_package(df.sparkSession)
    fields = [f for f in df.schema.fields if f.name not in columns]
    hashes = [T.StructField(c, T.ArrayType(T.LongType())) for c in columns.values()]
    return df.mapInArrow(_add(columns, one_in), T.StructType(fields + hashes))


def containment(a: str, b: str) -> Column:
    """The share of the smaller fingerprint that the other holds; 1 for two empty ones, 0 for one."""
    smaller = F.least(F.size(a), F.size(b))
    return (F.when(F.col(a) == F.col(b), 1.0).when(smaller == 0, 0.0)
            .otherwise(F.size(F.array_intersect(a, b)) / smaller))


def as_text(column: str) -> Column:
    """A fingerprint as hexadecimal numbers joined by commas."""
    return F.concat_ws(",", F.transform(column, lambda h: F.lower(F.hex(h))))
