"""Token ids of a corpus in packed files.

Every id takes as many bits as the largest id of the vocabulary needs.  The files are
Parquet tables whose rows are blocks of whole documents in ascending order of their ids:

==========  ============================================================
``part``    number of the part; parts and blocks are in document order
``block``   number of the block in its part
``before``  ids of the part in front of the block
``docs``    identifiers of the documents
``ends``    where each document ends, in ids from the start of the block
``bits``    width of an id
``packed``  the ids, lowest bit first, without gaps
==========  ============================================================

A block can be read alone: Parquet finds it by ``part`` and ``before``, and id i of it starts
at bit ``i * bits``.  Spark commits the files, so a lost executor leaves none half written, and
they work on any storage that Spark writes to.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabweather.llm.tables import documents, id_and_text, ship_package
from cabweather.session import run_dir

VOCABULARY = "word_bpe_49k.json"
END = 1
BLOCK_IDS = 1 << 18
#: Bytes of text that are encoded together; a longer text is encoded alone.
PIECE = 1 << 22
#: Known words are forgotten once there are more than this.
REMEMBERED = 500_000
#: Words that go through the tokenizers library at a time.
NEW_WORDS = 1000
#: Latin letters, digits and signs: all composed, and lower-cased one by one.
COMMON = "!-~\u00a1-\u00ff"
#: The letters and numbers among them, in lower case.
LETTERS, NUMBERS = "a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u00ff", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
BLOCKS = "part int, block int, before long, docs array<long>, ends array<long>, bits int, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below ``2**bits`` without gaps, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = (ids.astype("<u4")[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(spread.astype(np.uint8), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a block, from their own bytes only."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}")[start:end].astype(np.uint32)
    first = start * bits // 8
    some = np.unpackbits(np.frombuffer(packed, np.uint8)[first:-(-end * bits // 8)], bitorder="little")
    some = some[start * bits - first * 8:][:(end - start) * bits].reshape(-1, bits)
    return (some.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)


def take(values: np.ndarray, at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chosen rows of a ragged table, and where each begins; row i is ``values[at[i]:at[i + 1]]``."""
    sizes = np.diff(at)[rows]
    begins = np.append(0, np.cumsum(sizes))
    return values[np.arange(begins[-1]) + np.repeat(at[:-1][rows] - begins[:-1], sizes)], begins


def odd(texts: pa.Array) -> pa.Array:
    """Whether each text holds other than common characters."""
    return pc.match_substring_regex(texts, f"[^{COMMON}]")


class WordTokenizer:
    """A tokenizer with lower-case words, which it splits off by a pattern before it looks for tokens.

    No token crosses white space, so Arrow splits many texts there at once, and each different stretch
    is looked at once.  Stretches of common characters are split by the vocabulary's own pattern first,
    as they share most of their words.  Only words that are not known yet go through the library.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.definition = file.read()
        self.bits = max(1, (Tokenizer.from_str(self.definition).get_vocab_size() - 1).bit_length())
        self._forget()

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "bits": self.bits}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def _forget(self) -> None:
        self.rows = {"": 0}
        self.ids, self.at = np.zeros(0, np.uint32), np.zeros(2, np.int64)

    @cached_property
    def whole(self) -> Tokenizer:
        made = Tokenizer.from_str(self.definition)
        made.encode_special_tokens = True
        return made

    @cached_property
    def by_word(self) -> tuple[str, Tokenizer]:
        """The pattern of words in lower-case text, and a tokenizer for such words with spaces between them."""
        definition = json.loads(self.definition)
        split, in_bytes = definition["pre_tokenizer"]["pretokenizers"]
        at_spaces = split | {"pattern": {"String": " "}, "behavior": "Removed", "invert": False}
        words = definition | {"normalizer": None, "added_tokens": [], "pre_tokenizer": {
            "type": "Sequence", "pretokenizers": [at_spaces, in_bytes]}}
        pattern = split["pattern"]["Regex"].replace(r"\p{L}", LETTERS).replace(r"\p{N}", NUMBERS)
        return pattern, Tokenizer.from_str(json.dumps(words))

    @cached_property
    def final(self) -> np.ndarray:
        """Whether each id stands for the end of a word."""
        model = json.loads(self.definition)["model"]
        found = np.zeros(1 << self.bits, bool)
        found[[i for token, i in model["vocab"].items() if token.endswith(model["end_of_word_suffix"])]] = True
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        return self.encode_all(pa.array([text], pa.large_string()))[0].astype("<u4").tobytes()

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each text begin."""
        in_text = pc.ascii_split_whitespace(texts)
        stretches = in_text.flatten().dictionary_encode()
        different = stretches.dictionary
        apart = pc.replace_substring_regex(pc.utf8_lower(different), pattern=self.by_word[0], replacement=r"\0 ")
        in_stretch = pc.split_pattern(pc.if_else(odd(different), different, apart), " ")
        words = in_stretch.flatten().dictionary_encode()
        ids, at = take(*self._words(words.dictionary), words.indices.to_numpy())
        ids, at = take(ids, at[in_stretch.offsets.to_numpy()], stretches.indices.to_numpy())
        return ids, at[in_text.offsets.to_numpy()]

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.rows) > REMEMBERED:
            self._forget()
        names = words.to_numpy(zero_copy_only=False).tolist()
        rows = [*map(self.rows.get, names)]
        if None in rows:
            strange = odd(words).to_numpy(zero_copy_only=False).tolist()
            new = [(w, alone) for w, row, alone in zip(names, rows, strange) if row is None]
            self._learn([w for w, alone in new if not alone], self._together)
            self._learn([w for w, alone in new if alone], self._alone)
            rows = map(self.rows.__getitem__, names)
        return take(self.ids, self.at, np.fromiter(rows, np.int64, len(names)))

    def _learn(self, words: list[str], encode: Callable) -> None:
        """Remember the ids of new words; ``encode`` returns those of some words, and how many each has."""
        if words:
            ids, sizes = zip(*[encode(words[i:i + NEW_WORDS]) for i in range(0, len(words), NEW_WORDS)])
            self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words))))
            self.at = np.append(self.at, self.at[-1] + np.cumsum(np.concatenate(sizes)))
            self.ids = np.concatenate([self.ids, *ids])

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Common words in one call: the last token of a word is one of those that only end words."""
        coded, = self.by_word[1].encode_batch_fast([" ".join(words)], add_special_tokens=False)
        ids = np.array(coded.ids, np.uint32)
        ends = np.flatnonzero(self.final[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._alone(words)

    def _alone(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [c.ids for c in self.whole.encode_batch_fast(stretches, add_special_tokens=False)]
        return np.array([*chain.from_iterable(ids)], np.uint32), np.array([*map(len, ids)], np.int64)


def _coded(tokenizer: WordTokenizer, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Each document of a batch with its ids and the end id."""
    names, texts = batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_string())
    before = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
    i = 0
    while i < len(names):
        j = max(i + 1, int(np.searchsorted(before, before[i] + PIECE, "right")) - 1)
        ids, at = tokenizer.encode_all(texts[i:j])
        for k in range(i, j):
            yield names[k], np.append(ids[at[k - i]:at[k - i + 1]], np.uint32(END))
        i = j


def _write(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core; the library would start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, part = shared.value, TaskContext.get().partitionId()
        docs, ids, block, before, size = [], [], 0, 0, 0

        def packed() -> pa.RecordBatch:
            row = {"part": part, "block": block, "before": before, "docs": docs,
                   "ends": np.cumsum([len(i) for i in ids]).tolist(), "bits": tokenizer.bits,
                   "packed": pack(np.concatenate(ids), tokenizer.bits)}
            return pa.RecordBatch.from_pylist([row], SCHEMA)

        for batch in batches:
            for name, coded in _coded(tokenizer, batch):
                docs.append(name)
                ids.append(coded)
                size += len(coded)
                if size >= BLOCK_IDS:
                    yield packed()
                    docs, ids, block, before, size = [], [], block + 1, before + size, 0
        if docs:
            yield packed()
    return run


SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()),
                    ("docs", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                    ("bits", pa.int32()), ("packed", pa.binary())])


def write_tokens(docs: DataFrame, path: str, tokenizer: WordTokenizer) -> None:
    """Encode every text, end it with id 1 and write the files to ``path``, in order of ``doc_id``.

    An empty or NULL text is its end id alone.  Rows that share an id follow each other.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    (id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_write(shared), BLOCKS).write.parquet(path))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            block = {c: batch.column(c)[row] for c in batch.schema.names}
            ends = block["ends"].values.to_numpy()
            starts = np.append(0, ends[:-1])
            ids = unpack(block["packed"].as_buffer(), block["bits"].as_py(), 0, int(ends[-1])).astype("<u4")
            for i in range(0, len(ends), 1000):
                some = slice(i, i + 1000)
                yield pa.record_batch({
                    "part": np.full(len(ends[some]), block["part"].as_py(), np.int32),
                    "doc_id": block["docs"].values[some], "start": starts[some] + block["before"].as_py(),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts[some], ends[some])], pa.binary())})


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (32-bit little-endian) from the files."""
    ship_package(spark)
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = blocks.groupBy("part").agg(F.max(F.col("before") + F.element_at("ends", -1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    return (blocks.mapInArrow(_read, "part int, doc_id long, start long, ids binary").join(parts, "part")
            .select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "ids"))


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents, read them back, and describe each document's."""
    path = run_dir(spark, "token-files")
    write_tokens(documents(spark, data_dir), path,
                 WordTokenizer(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)))
    return read_tokens(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                           F.crc32("ids").alias("ids_crc32"))
