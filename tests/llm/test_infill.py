"""Fill-in-the-middle texts against a version that works on Python strings."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from seedsight.llm import infill

# texts made up for these tests
TEXTS = ["one\ntwo\nthree", "", None, "\n", "\n\n", "no line break", "é\nüber 日本\n🙂🙂\nend\n", "🙂", "has <S> in it\nnext\n",
         "ends with <S\n>next\n<\nS>\n", "tab\tand\r\nreturn\r\n", "ß" * 50 + "\n" + "x" * 70]


def plain_version(id_, text, unit, seed=7, rate=100, suffix_first=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    h = infill.draws(id_, seed)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in infill.MARKS) or h[2] % 100 >= rate:
        return id_, len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < suffix_first:
        return id_, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return id_, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["line", "character"])
@pytest.mark.parametrize("rate", [100, 40])
def test_equals_plain_version_and_restores(spark, unit, rate):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS * 12)] + [(None, "no id\nat all\n", "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = infill.fill_in_middle(docs, unit, rate=rate)
    got = made.select("*", infill.restored(F.col("output"), F.col("form")).alias("again")).collect()
    key = lambda r: (r[0] is None, r[0])
    expected = sorted((plain_version(i, t, unit, rate=rate) for i, t, _ in rows), key=key)
    assert sorted((tuple(r)[:-1] for r in got), key=key) == expected
    texts = {i: t or "" for i, t, _ in rows}
    assert all(r.again == texts[r.doc_id] for r in got)
    assert {"psm", "spm", "plain"} == {r.form for r in got}


def test_places_convert_both_ways():
    text = "aé日🙂b" * 3
    data = np.frombuffer(text.encode(), np.uint8)
    places = infill.Places(data)
    characters = np.arange(len(text) + 1)
    in_bytes = np.array([len(text[:i].encode()) for i in characters])
    assert (places.to_bytes(characters) == in_bytes).all()
    assert (places.to_characters(in_bytes) == characters).all()


def test_long_text_and_empty_table(spark):
    long = "zeile für zeile 日本\n" * 300_000  # over 7 MB
    docs = spark.createDataFrame([(5, long)], "doc_id long, text string")
    row = infill.fill_in_middle(docs).first()
    assert tuple(row) == plain_version(5, long, "line")
    assert infill.fill_in_middle(docs.limit(0)).collect() == []
