"""The text operators against brute force, exact round trips and held-out labels."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cabweather.llm import (byte_bpe, fingerprints, mixing, near_duplicates, quality, repeats, search, shards,
                            token_files, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, bucket string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(seed=1):
    """Made-up texts: random words, copies, near copies, a shared passage, and odd rows."""
    draw = random.Random(seed)
    def words(n):
        return [draw.choice("abcdefghij") + str(draw.randint(0, 300)) for _ in range(n)]
    shared, texts = words(60), []
    for i in range(12):
        text = words(120)
        texts += [text, text[:50] + ["changed"] + text[51:]] + ([text] if i % 3 == 0 else [])
        texts.append(words(20) + shared + words(30))
    texts = [" ".join(t) for t in texts] + [None, "", " \n", "one", "a b c", "é ß\t中", "x " * 5000, " ".join(words(9000))]
    return [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), 1, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_brute_force(docs, empty):
    sets = {}
    for i, text, *_ in made_up():
        w = (text or "").split()
        n = min(5, len(w))
        sets[i] = {tuple(w[j:j + n]) for j in range(len(w) - n + 1)} if w else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == root
    assert near_duplicates.near_duplicate_classes(empty).count() == 0
    assert near_duplicates.drop_near_duplicates(docs).count() == len(set(root.values()))


def test_a_repeated_row_keeps_its_text(spark):
    # Made-up documents, one of them stored twice and one id given to two texts.
    texts = [" ".join(f"{name}{i}" for i in range(80)) for name in "abc"]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (3, ""), (3, "")],
                                 "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    rows = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(rows) == 6 and sorted(r.doc_id for r in rows if r.keep) == [1, 2, 2, 3]
    kept = corpus_pipeline.without_repeats(spark, corpus_pipeline.distinct(spark, docs, ""), "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, texts[0]), (2, texts[1]), (2, texts[2]), (3, "")]


def test_documents_without_an_id_stay(spark):
    # Made-up documents; the first and the last share a passage of 80 words.
    a, b, c = (" ".join(f"{name}{i}" for i in range(80)) for name in "abc")
    docs = spark.createDataFrame([(None, f"{a} {b}", "s"), (None, c, "s"), (None, None, "s"), (1, f"{a} end", "s")],
                                 "doc_id long, text string, source string")
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    for stage in (corpus_pipeline.distinct, corpus_pipeline.without_repeats, corpus_pipeline.mixed):
        docs = stage(spark, docs, "")
    assert {(r.doc_id, r.text) for r in docs.collect()} >= {(None, b), (None, c), (1, "end")}


def test_near_copies_that_repeat_a_passage(spark):
    # Made-up texts in pairs; the second has five other words and a fifth of the text fifty times.
    rows, alike = [], set()
    for k in range(40):
        text = [f"{k}w{i}" for i in range(400)]
        other = [w + "x" if i in range(100, 350, 50) else w for i, w in enumerate(text)] + text[:80] * 49
        a, b = ({tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in (text, other))
        alike |= {k} if len(a & b) >= 0.8 * len(a | b) else set()
        rows += [(2 * k, " ".join(text)), (2 * k + 1, " ".join(other))]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(alike) == 40 and {r.class_id // 2 for r in found if r.class_id != r.doc_id} == alike


def test_blocks_of_a_bucket_link_like_the_whole():
    ids, sets = np.arange(4), [np.arange(a, a + 100) for a in (0, 5, 10, 500)]
    assert near_duplicates.link(ids, np.zeros(4), sets, 0.8).tolist() == [0, 0, 0, 3]
    assert near_duplicates.link(ids, np.array([0, 1, 1, 1]), sets, 0.8).tolist() == [0, 0, 0, 3]


def test_repeats_match_brute_force(docs, empty):
    words = {i: WORD.findall(t or "") for i, t, *_ in made_up()}
    seen = Counter(tuple(w[j:j + 35]) for w in words.values() for j in range(len(w) - 34))
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, w in words.items():
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        assert (rows[i].n_words, rows[i].n_removed) == (len(w), len(gone))
        assert WORD.findall(rows[i].text or "") == [x for k, x in enumerate(w) if k not in gone]
    assert rows[0].bucket == "clash" and repeats.drop_repeats(empty).count() == 0


def test_byte_bpe_matches_the_library(docs, empty):
    bpe = byte_bpe.ByteBpe.read(byte_bpe.vocabulary_path())
    pattern = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    library = tiktoken.Encoding("own", pat_str=pattern, special_tokens={}, mergeable_ranks=bpe.ranks)
    draw = random.Random(2)
    texts = ["".join(draw.choice(" \t\n\x1c\x85\u00a0'stdré中9²!?\U0001f600\x00") for _ in range(20)) for _ in range(3000)]
    for text in [*texts, "", "ab" * 20000]:
        ids = np.frombuffer(bpe.encode(text), np.int32).tolist()
        assert ids == library.encode_ordinary(text) and bpe.decode(ids).decode() == text
    assert {r.doc_id: r.text for r in byte_bpe.tokenize(docs).collect()} == {i: t or "" for i, t, *_ in made_up()}
    assert byte_bpe.tokenize(empty).count() == 0


def test_perfect_hash_has_one_slot_per_key():
    keys = [str(i).encode() for i in range(5000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(table.slot_key.tolist()) == list(range(5000))
    assert table.find(keys) == list(range(5000)) and table.find([b"x", b""]) == [-1, -1]


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    tokenizer, library = token_files.WordTokenizer(path), Tokenizer.from_file(path)
    token_files.write_tokens(docs, str(tmp_path / "ids"), tokenizer)
    start = 0
    for row in token_files.read_tokens(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        ids = library.encode(made_up()[row.doc_id][1] or "", add_special_tokens=False).ids + [1]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    token_files.write_tokens(empty, str(tmp_path / "none"), tokenizer)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_words_encoded_once_match_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    tokenizer, draw = token_files.WordTokenizer(path), random.Random(3)
    signs = [*map(chr, range(256)), *("''sdtmrevl'SDTM \n.," * 9), *"\u0301\u0307\u0331\u0130\u03a3\u03c2\u4e2d\u2019\u2003"]
    texts = ["".join(draw.choices(signs, k=25)) for _ in range(3000)] + ["", "\n", "it's DON'T", "<|endoftext|>"]
    for text, coded in zip(texts, tokenizer.whole.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == coded.ids


def test_many_texts_share_their_words(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    monkeypatch.setattr(token_files, "REMEMBERED", 40)
    tokenizer, library = token_files.WordTokenizer(path), Tokenizer.from_file(path)
    texts = ["One two, two's", "", "two\u00a0ONE \u4e2d\u6587 caf\u00e9", "\x0btwo.one\r\n", " ".join(f"w{i}x" for i in range(50))]
    for _ in range(2):
        ids, at = tokenizer.encode_all(pa.array(texts, pa.large_string()))
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [library.encode(t).ids for t in texts]
    known = len(tokenizer.rows)
    tokenizer.encode_all(pa.array(["ONE,two TWO.one one's"], pa.large_string()))
    assert known <= 40 and len(tokenizer.rows) == known


@pytest.mark.parametrize("bits", [1, 5, 13, 16, 17])
def test_packed_ids_are_read_from_the_middle(bits):
    ids = np.random.default_rng(0).integers(0, 2**bits, 1000)
    assert (token_files.unpack(token_files.pack(ids, bits), bits, 37, 911) == ids[37:911]).all()


def test_mix_reaches_targets(docs, empty):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count() and sorted(rows) == sorted(mixing.mix(docs).collect())
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= max(r["size"] for r in mine)
        assert mine[0].target <= 3 * mine[0].source_size + 1e-6 and all(r.taken <= 3 * r["size"] for r in mine)
    assert mixing.mix(empty).count() == 0


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://A.Example.NET/en/1?x", "http://net/", "http://net", "http://anet/x",
            "https://b.example.com/de/", "x://example.com/de", "http://w.org/fr/a#b", "http://net:80/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    found = [r.rule for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found == [None, None, None, "example.net/en/", "net/", None, None, "example.com/de/", None, "org/fr/", None]
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_shards_are_even_and_gapless(docs, empty):
    rows = [r for r in shards.shard_documents(docs, 4)[0].collect()]
    for shard in range(4):
        places = sorted(r.slot for r in rows if r.shard == shard)
        assert places == list(range(len(places)))
    assert len(rows) == docs.count() and shards.shard_documents(empty, 4)[0].count() == 0


def test_edited_map_moves_little():
    size = dict.fromkeys(range(400), 10)
    old = shards.first_map(size, 4)
    new = shards.edited_map(old, size, 5)
    assert set(Counter(new.values()).values()) == {80}
    assert all(new[s] == 4 for s in size if new[s] != old[s])


def test_fingerprints(docs, empty):
    marked = fingerprints.fingerprint(docs.select("doc_id", "text"), {"text": "mark"}, one_in=2)
    marks = {r.doc_id: r.mark for r in marked.collect()}
    assert marks[0] == marks[2] and len(marks[0]) > 30
    alike = len(set(marks[0]) & set(marks[1])) / len(marks[0])
    assert 0.85 < alike <= 1 and not set(marks[0]) & set(marks[3])
    assert fingerprints.fingerprint(empty, {"text": "mark"}).count() == 0


@pytest.mark.parametrize("shards", [3, 40])
def test_search_is_exact(docs, empty, shards):
    index = search.build_index(docs.repartition(shards))
    assert shards == 3 or index.select("turn").distinct().count() > 1
    terms = {i: Counter(re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").lower())) for i, t, *_ in made_up()}
    n, mean = len(terms), sum(sum(c.values()) for c in terms.values()) / len(terms)
    held = Counter(w for c in terms.values() for w in c)
    rows = search.search(index, docs, k=5).collect()
    for query, wanted in terms.items():
        scores, mine = {}, sorted((r for r in rows if r.query_id == query), key=lambda r: r["rank"])
        for doc, c in terms.items():
            norm = 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)
            scores[doc] = sum(np.log(1 + (n - held[w] + 0.5) / (held[w] + 0.5)) * c[w] * 2.2 / (c[w] + norm)
                              for w in wanted if w in c)
        best = [s for s in sorted(scores.values(), reverse=True)[:5] if s > 0]
        assert [r.score for r in mine] == pytest.approx(best, rel=1e-4)
        assert [scores[r.doc_id] for r in mine] == pytest.approx(best, rel=1e-4)
        assert len({r.doc_id for r in mine}) == len(mine)
    assert search.search(search.build_index(empty), empty).count() == 0


@pytest.mark.parametrize("frequent", [0, 3, 1024])
def test_queries_scored_together_match_each_alone(monkeypatch, frequent):
    monkeypatch.setattr(search, "FREQUENT", frequent)
    draw, docs = np.random.default_rng(5), 300
    # Made-up counts of 90 terms, the first of them in most documents; every text is there twice.
    repeats = np.tile(draw.poisson(3 / np.arange(1, 91), (docs // 2, 90)), (2, 1))
    place, term = np.nonzero(repeats)
    row = search._shard(0, [np.arange(docs)], [(place, term.astype(np.uint64), repeats[place, term], repeats.sum(axis=1))])
    shard = search.Shard({c: row.column(c)[0] for c in row.schema.names}, 12.0)
    asked = [np.sort(draw.choice(99, n, replace=False)).astype(np.uint64) for n in (1, 40, 0, 99, 7)]
    weights, firsts = draw.random(147), np.cumsum([0, *map(len, asked)])
    query, found, scores = shard.best(firsts, np.concatenate(asked), weights, 10, np.zeros(5))
    gain = repeats * 2.2 / (repeats + 1.2 * (0.25 + 0.75 * repeats.sum(axis=1, keepdims=True) / 12.0))
    for i, terms in enumerate(asked):
        held = terms < 90
        wanted = gain[:, terms[held].astype(int)] @ weights[firsts[i]:firsts[i + 1]][held]
        order = np.lexsort((np.arange(docs), -wanted.round(5)))[:10]
        assert found[query == i].tolist() == order[wanted[order] > 0].tolist()
        assert scores[query == i] == pytest.approx(wanted[order][wanted[order] > 0], rel=1e-5)


def test_search_without_ids_and_with_very_common_words(spark):
    # Made-up texts: one holds a word more often than 16 bits can count.
    docs = spark.createDataFrame([(None, "red fish"), (4, "red " * 70_000), (4, "blue fish"), (5, None)], "doc_id long, text string")
    index = search.build_index(docs.coalesce(1))
    assert max(np.frombuffer(index.first().repeats, np.int32)) == 70_000
    rows = search.search(index, spark.createDataFrame([(None, "fish"), (9, "red")], "doc_id long, text string")).collect()
    assert {(r.query_id, r["rank"], r.doc_id) for r in rows} == {(None, 1, None), (None, 2, 4), (9, 1, 4), (9, 2, None)}


def test_rejected_rows_go_whatever_their_ids(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    model = quality.train(table, spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"))
    verdicts = quality.judge(table, model)
    good, bad = [[r.doc_id for r in verdicts.where(f"accepted = {a}").orderBy("doc_id").limit(40).collect()] for a in ("true", "false")]
    text = {r.doc_id: r for r in table.where(F.col("doc_id").isin(good + bad)).collect()}
    # Ids are taken away or shared between an accepted and a rejected text.
    rows = [(None if i % 2 else i, text[d].text, text[d].source, text[d].lang) for ids in (good, bad) for i, d in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    wanted = sorted(r.text for r in quality.judge(docs, model).join(
        docs.withColumn("content", quality.content()).drop("doc_id"), "content").where("accepted").dropDuplicates(["content"]).collect())
    kept = quality.drop_rejected(docs, model)
    assert kept.columns == docs.columns and sorted({r.text for r in kept.collect()}) == sorted(set(wanted))
    assert 0 < len(wanted) < len(rows)


def test_better_documents_are_taken_more_often(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "'a b c' text", "if(id % 4 = 0, 's', 't') source", "if(id % 8 < 4, 0.9d, 0.1d) q")
    taken = {r.q: r.n for r in mixing.mix(docs, share=0.3, quality=F.col("q")).join(docs.select("doc_id", "q"), "doc_id")
             .where("source = 't'").groupBy("q").agg(F.sum("copies").alias("n")).collect()}
    assert taken[0.9] > 2 * taken[0.1] > 0


def test_texts_that_share_an_id_are_drawn_apart(spark):
    docs = spark.range(600).selectExpr("id % 2 doc_id", "concat('word ', id) text", "if(id % 3 = 0, 'a', 'b') source")
    mixed = mixing.repeat_by_mix(docs)
    assert mixed.columns == docs.columns
    assert {r.source: r.n for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()} == pytest.approx(
        {"a": 600 * 5 / 7, "b": 600 * 2 / 7}, abs=1)


def test_quality_on_held_out_labels(spark, data_root, empty):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = quality.train(docs, labels.where("doc_id % 2 = 0"))
    held = quality.judge(docs, model).join(labels.withColumnsRenamed({"quality": "q", "toxic": "t"}).where("doc_id % 2 = 1"), "doc_id")
    right = held.selectExpr("avg(cast(accepted = (q = 1 AND t = 0) AS int))").first()[0]
    assert right > 0.9
    assert quality.judge(empty, model).count() == 0


def test_digest_of_kept_words(spark, small_dir):
    row = repeats.repeated_passages(spark, small_dir).where("n_removed = 0").orderBy("doc_id").first()
    text = spark.read.parquet(f"{small_dir}/documents.parquet").where(f"doc_id = {row.doc_id}").first().text
    assert row.kept_sha256 == hashlib.sha256(" ".join(WORD.findall(text)).encode()).hexdigest()
