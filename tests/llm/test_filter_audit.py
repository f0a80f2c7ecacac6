"""The filter audit against a replay of every order, document by document."""

import itertools
import random
import re
from collections import Counter

from cabweather.llm.filter_audit import count_failures, interactions

SCHEMA = "doc_id long, text string, lang string, source string, part string, mask int, who string"
LABELS = "doc_id long, quality int, toxic int, part string"


def made_up():
    """Made-up texts that fail some of the filters, with copies in several parts and odd rows."""
    draw = random.Random(4)
    def text(words, kinds, extra=""):
        return " ".join(f"w{draw.randrange(kinds)}" for _ in range(words)) + extra
    texts = [text(draw.choice([10, 49, 50, 80]), draw.choice([20, 5000]), draw.choice(["", " $", " ABCDEFGHIJKLMNOP" * 3]))
             for _ in range(40)]
    texts += [draw.choice(texts[:8]) for _ in range(60)] + [None, "", "", "\x1c" * 60, "É A\x0bb", text(30000, 9)]
    ids = list(range(-3, len(texts) - 4)) + [None]
    draw.shuffle(ids)
    return [(i, t, "en", draw.choice(["web", "books", "", None]), "clash", 7, "x") for i, t in zip(ids, texts)]


def failed(rows):
    place = {}
    for i, t, *_ in rows:
        place[t or ""] = min(place.get(t or "", 1 << 70), 1 << 69 if i is None else i)
    for i, t, _, source, *_ in rows:
        text = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield i, source or "", {f for f, fails in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": place[text] < (1 << 69 if i is None else i)}.items() if fails}


def expected(rows, labels):
    out, shapley = Counter(), Counter()
    marks = {i: (q == 1, t == 1) for i, q, t, _ in labels}
    parts = {source or "" for _, _, _, source, *_ in rows}
    orders = ["".join(o) for o in itertools.permutations("ABCDE")]
    for i, part, fails in failed(rows):
        good, toxic = marks.get(i, (False, False))
        for order in orders:
            gone = False
            for step, f in enumerate(order, 1):
                key = part, order, step
                out[key, "redundant"] += gone and f in fails
                out[key, "unique_fails"] += fails == {f}
                if not gone and f in fails:
                    gone = True
                    out[key, "removed"] += 1
                    out[key, "good_lost"] += good
                    out[key, "toxic_lost"] += toxic
                    shapley[part, f] += 1
                out[key, "kept"] += not gone
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    return {(p, o, s): (*(out[(p, o, s), n] for n in names), shapley[p, o[s - 1]])
            for p in parts for o in orders for s in range(1, 6)}


def as_dict(audit):
    return {tuple(r[:3]): tuple(r[3:]) for r in audit.collect()}


def test_files_in_any_order_give_the_replayed_audit(spark, tmp_path):
    rows = made_up()
    labels = [(r[0], k % 3 % 2, k % 2, "x") for k, r in enumerate(rows) if k % 4]
    landing, work = str(tmp_path / "in"), str(tmp_path / "work")
    known = spark.createDataFrame(labels, LABELS)

    def run():
        docs = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        return count_failures(docs, known, work)

    # Larger ids land first, so later files take the place of earlier documents.
    rows.sort(key=lambda r: -(1 << 69) if r[0] is None else -r[0])
    for part in (rows[:40], rows[40:70]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    assert as_dict(interactions(run())) == expected(rows[:70], labels)
    spark.createDataFrame(rows[70:], SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    assert as_dict(interactions(run())) == expected(rows, labels)
    assert as_dict(interactions(run())) == expected(rows, labels)


def test_no_documents(spark, tmp_path):
    landing = str(tmp_path / "in")
    spark.createDataFrame([], SCHEMA).coalesce(1).write.parquet(landing)
    docs = spark.readStream.schema(SCHEMA).parquet(landing)
    assert interactions(count_failures(docs, spark.createDataFrame([], LABELS), str(tmp_path / "work"))).count() == 0
