"""Language identification on made-up languages and on odd rows."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from seedsight.llm import languages
from seedsight.llm.toxicity import held_out

# syllables of three languages made up for these tests
SYLLABLES = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "er", "kei"], "cc": ["ño", "ción", "lla", "que"]}


def text(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


def rows(n):
    rng = random.Random(1)
    out = []
    for i in range(n):
        language = rng.choice(sorted(SYLLABLES))
        out.append((i, text(rng, language, rng.choice([3, 30, 200])), language))
    return out


def test_unseen_texts(spark):
    docs = spark.createDataFrame(rows(400), "doc_id long, text string, lang string")
    model = languages.learn(docs.where(~held_out(F.col("doc_id"))))
    found = languages.identify(docs, model).join(docs, "doc_id").where(held_out(F.col("doc_id"))).collect()
    assert len(found) > 60
    assert np.mean([r.lang_pred == r.lang for r in found]) >= 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, l, 0) for i, t, l in rows(120)] + [(500, "kalo", None, 0), (501, None, "aa", 0)],
                                 "doc_id long, text string, lang string, score int")
    model = languages.learn(docs)
    long = text(random.Random(2), "bb", 400_000)  # over 2 MB
    odd = [(1, None), (2, ""), (3, "12 34 !?"), (None, "kalomita"), (5, "QUE ÑOCIÓN lla"), (5, "QUE ÑOCIÓN lla"), (6, long), (7, "schung" * 200_000)]
    got = sorted((tuple(r) for r in languages.identify(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()),
                 key=lambda r: (r[0] is None, r[0]))
    assert [r[:2] for r in got] == [(1, "und"), (2, "und"), (3, "und"), (5, "cc"), (5, "cc"), (6, "bb"), (7, "bb"), (None, "aa")]
    assert [r[2] for r in got[:3]] == [0, 0, 0]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "kalo", None)], "doc_id long, text string, lang string")
    assert tuple(languages.identify(docs, languages.learn(docs)).first()) == (1, "und", 0.0)
    assert languages.identify(docs.limit(0), languages.learn(docs.limit(0))).collect() == []


def test_grams_are_those_of_each_word():
    cut = languages.grams(pa.array(["ab", "xyzuv", "ab", "Ab"]))
    parts = [cut.buckets[a:b].tolist() for a, b in zip(cut.starts, cut.starts[1:])]
    assert sorted(parts[0]) == sorted(parts[2]) == sorted(parts[3])
    # n-grams of " ab ": three single characters besides the last space, three pairs, two triples and one of four
    assert [len(p) for p in parts[:2]] == [3 + 3 + 2 + 1, 6 + 6 + 5 + 4]
    assert len(set(parts[0])) == 9
