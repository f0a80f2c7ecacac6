"""Removal of earlier passages against a search through every string."""

import random

from cabweather.llm.phrase_repeats import LENGTH, earlier_passages

SCHEMA = "doc_id long, text string, lang string, _id long, phrases int, core string"


def made_up():
    """Made-up texts with copies, near copies, shared lines, periodic text and odd rows."""
    draw = random.Random(5)
    def words(n):
        return " ".join(draw.choice(["é", "中", "a", "the", "of"]) + str(draw.randint(0, 99)) for _ in range(n))
    line, texts = words(40), []
    for i in range(25):
        text = words(150)
        cut = draw.randrange(len(text))
        texts += [text, text[:cut] + "#" + text[cut + 1:], text[cut:] + text[:cut], words(9) + line + words(12)]
    texts += [texts[0]] * 9 + [None, "", "x" * 99, "x" * 100, "x" * 5000, "ab" * 300, "cab" * 200, line + line]
    texts += [" ".join(texts[:30]) + words(90000), line[:LENGTH - 1] + "!"]
    ids = list(range(-9, len(texts) - 9))
    draw.shuffle(ids)
    return [(i, t, "en", 4, 4, "clash") for i, t in zip(ids, texts)]


def expected(rows):
    seen, out = set(), {}
    for i, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - LENGTH + 1):
            if (string := data[at:at + LENGTH]) in seen:
                gone[at:at + LENGTH] = b"\1" * LENGTH
            seen.add(string)
        marks = b"\0" + bytes(gone)
        out[i] = bytes(b for b, g in zip(data, gone) if not g), sum(
            b == 1 and a == 0 for a, b in zip(marks, marks[1:]))
    return out


def test_every_string_that_starts_earlier_goes(spark):
    rows = made_up()
    found = earlier_passages(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert {r.doc_id: (bytes(r.kept), len(r.spans)) for r in found} == expected(rows)
    assert all(r.n_bytes - len(r.kept) == sum(s["to"] - s["from"] for s in r.spans) for r in found)


def test_rows_without_an_id_or_with_the_same_one(spark):
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(60))
    rows = [(None, text + "1", "", 0, 0, ""), (None, None, "", 0, 0, ""), (7, text, "", 0, 0, ""), (7, text, "", 0, 0, ""),
            (8, text, "", 0, 0, "")]
    kept = [(r.doc_id, len(r.kept)) for r in earlier_passages(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(kept) == 5 and kept.count((None, 0)) == 1 and (8, 0) in kept
    assert earlier_passages(spark.createDataFrame([], SCHEMA)).count() == 0
