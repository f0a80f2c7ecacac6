"""Byte-level BPE encoding and decoding of whole texts.

A text is split into pre-tokens (words with the space before them, numbers, runs of
symbols, white space).  A pre-token that is a token of the vocabulary is found by a
minimal perfect hash: one slot per token, no empty slots, all new pre-tokens of a batch
looked up together.  Any other is merged from single bytes: a heap holds the possible
merges by rank, and the parts are linked, so a pre-token of n bytes takes n log n steps.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.llm.tables import documents, id_and_text, ship_package
from cabweather.llm.words import U, Words, mix

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: White space as the split pattern understands it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split pattern of the vocabulary within a stretch without inner white space.
PRE_TOKEN = regex.compile(
    rf"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+""")
#: White space up to the last character before a word, a word with the space before it, or one white character.
STRETCH = re.compile(rf"[{WHITE}]+(?![^{WHITE}])| ?[^{WHITE}]+|[{WHITE}]")
#: Stretches whose ids a Python worker remembers.
REMEMBERED = 600_000
#: Seeds tried at once for a group of keys.
TRIED = 64
STEP = 0x9E3779B97F4A7C15


def hashes(keys: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(k) for k in keys])
    return Words(np.frombuffer(b"".join(keys), np.uint8), np.append(0, ends[:-1]), ends, ends[:0]).hashes


class PerfectHash:
    """Maps each of n distinct keys to its own number below n, and other keys to -1.

    Keys fall into small groups.  A group has a seed that sends its keys to free slots;
    groups are placed from the largest down, and single keys take what is left.
    """

    def __init__(self, keys: list[bytes]):
        self.keys, n = keys, len(keys)
        h = hashes(keys)
        group = (h % U(n // 2 + 1)).astype(np.int64)
        self.seed = np.zeros(n // 2 + 1, np.int64)
        self.slot_key = np.full(n, -1)
        order = np.argsort(group, kind="stable")
        sizes = np.bincount(group, minlength=len(self.seed))
        first = np.cumsum(sizes) - sizes
        by_size = np.argsort(-sizes, kind="stable")
        for g in by_size[sizes[by_size] > 1]:
            mine, seed = order[first[g]:first[g] + sizes[g]], 1
            while not len(fits := self._fitting(h[mine], seed)):
                seed += TRIED
            self.seed[g] = seed + fits[0]
            self.slot_key[self._slots(h[mine], self.seed[g])] = mine
        single, free = order[first[sizes == 1]], np.flatnonzero(self.slot_key < 0)
        self.seed[group[single]], self.slot_key[free] = -free - 1, single

    def _fitting(self, h: np.ndarray, seed: int) -> np.ndarray:
        """Which of the next seeds send all these keys to different free slots."""
        slots = np.sort(self._slots(h, np.arange(seed, seed + TRIED)[:, None]), axis=1)
        return np.flatnonzero((self.slot_key[slots] < 0).all(axis=1) & (np.diff(slots) > 0).all(axis=1))

    def _slots(self, h: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
        return (mix(h + np.asarray(seed).astype(U) * U(STEP)) % U(len(self.keys))).astype(np.int64)

    def find(self, keys: list[bytes]) -> list[int]:
        if not keys:
            return []
        h = hashes(keys)
        seed = self.seed[(h % U(len(self.seed))).astype(np.int64)]
        found = self.slot_key[np.where(seed < 0, -seed - 1, self._slots(h, seed))]
        return [i if self.keys[i] == k else -1 for i, k in zip(found.tolist(), keys)]


class ByteBpe:
    """A vocabulary: tokens by rank, which is also their id."""

    def __init__(self, tokens: list[bytes]):
        self.whole = PerfectHash(tokens)

    @classmethod
    def read(cls, path: str) -> ByteBpe:
        """Lines of a token in base64 and its rank; ranks run from 0 without gaps."""
        with open(path, "rb") as lines:
            ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
        return cls([token for _, token in ranked])

    def __getstate__(self) -> dict:
        return {"whole": self.whole}

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {token: i for i, token in enumerate(self.whole.keys)}

    @cached_property
    def pairs(self) -> dict[tuple[int, int], int]:
        """Ranks of the tokens of two bytes, as the heap holds them: above 32 bits each of start and end."""
        return {(t[0], t[1]): i << 64 for i, t in enumerate(self.whole.keys) if len(t) == 2}

    @cached_property
    def known(self) -> dict[str, bytes]:
        return {}

    def merge(self, piece: bytes) -> list[int]:
        """The ids of a pre-token that is no token: always the lowest rank first, the leftmost of equals."""
        n, rank_of, pairs = len(piece), self.ranks.get, self.pairs
        end, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [pairs[ab] | i << 32 | i + 2 for i, ab in enumerate(zip(piece, piece[1:])) if ab in pairs]
        heapify(heap)
        while heap:
            merge = heappop(heap)
            i, stop = merge >> 32 & 0xFFFFFFFF, merge & 0xFFFFFFFF
            middle = end[i]
            if not 0 < middle < n or end[middle] != stop:
                continue
            end[i], end[middle], before[stop] = stop, 0, i
            if i and (rank := rank_of(piece[before[i]:stop])) is not None:
                heappush(heap, rank << 64 | before[i] << 32 | stop)
            if stop < n and (rank := rank_of(piece[i:end[stop]])) is not None:
                heappush(heap, rank << 64 | i << 32 | end[stop])
        ids, i = [], 0
        while i < n:
            ids.append(rank_of(piece[i:end[i]]))
            i = end[i]
        return ids

    def _learn(self, stretches: list[str]) -> None:
        known, pieces = self.known, [PRE_TOKEN.findall(s) for s in stretches]
        new = list({p for parts in pieces for p in parts}.difference(known))
        coded = [p.encode() for p in new]
        ids = {p: pack("<i", i) if i >= 0 else pack(f"<{len(m := self.merge(c))}i", *m)
               for p, c, i in zip(new, coded, self.whole.find(coded))}
        for stretch, parts in zip(stretches, pieces):
            known[stretch] = b"".join([ids[p] if p in ids else known[p] for p in parts])

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit integers."""
        stretches = STRETCH.findall(text)
        if new := set(stretches).difference(self.known):
            if len(self.known) > REMEMBERED:
                self.known.clear()
                new = set(stretches)
            self._learn(list(new))
        return b"".join(map(self.known.__getitem__, stretches))

    @cached_property
    def tokens(self) -> pa.Array:
        """The bytes of each id."""
        return pa.array(self.whole.keys, pa.binary())

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.whole.keys.__getitem__, ids))

    def decode_lists(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids; NULL for NULL."""
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()]).astype(np.int32)
        tokens = pa.ListArray.from_arrays(ends, self.tokens.take(ids.flatten()), mask=ids.is_null())
        return pc.binary_join(tokens, b"")


def _encode(vocabulary) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary.value
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                ids = [bpe.encode(t) for t in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": pa.ListArray.from_arrays(
                    ends.astype(np.int32), np.frombuffer(b"".join(ids), np.int32))})
    return run


def _decode(vocabulary, column: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary.value
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                yield part.append_column("decoded", bpe.decode_lists(part.column(column)))
    return run


class Codec:
    """Encodes and decodes columns with one vocabulary, sent to each executor once."""

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        self.vocabulary = spark.sparkContext.broadcast(ByteBpe.read(path))

    def encode(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``doc_id``, ``ids`` for every row; an empty or NULL text has no ids.  No special tokens."""
        return id_and_text(docs, id_col, text_col).mapInArrow(_encode(self.vocabulary), "doc_id long, ids array<int>")

    def decode(self, tokens: DataFrame, ids_col: str = "ids") -> DataFrame:
        """``tokens`` with the bytes of its ids as ``decoded``; NULL for NULL."""
        tokens = tokens.drop("decoded")
        return tokens.mapInArrow(_decode(self.vocabulary, ids_col),
                                 tokens.withColumn("decoded", F.lit(b"").cast("binary")).schema)


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    codec = Codec(spark, vocabulary_path(tokenizers))
    return codec.decode(codec.encode(documents(spark, data_dir))).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenize(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the text they decode to, for every row of ``docs``."""
    codec = Codec(docs.sparkSession, vocabulary_path(tokenizers))
    return codec.decode(codec.encode(docs)).select("doc_id", "ids", F.col("decoded").cast("string").alias("text"))
