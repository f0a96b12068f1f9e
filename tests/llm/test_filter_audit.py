"""The filter audit against a version that applies every order to every document."""

import random
import re
from fractions import Fraction
from itertools import permutations

from seedsight.llm import filter_audit

WORDS = "[^\x20\x09-\x0D]+"


def failed(row, rows):
    text = row[1] or ""
    words = re.findall(WORDS, text)
    found = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
             "E": any((other[1] or "") == text and other[0] < row[0] for other in rows)}
    return {f for f, fails in found.items() if fails}


def plain_version(rows, labels):
    marks = {i: (q, t) for i, q, t in labels}
    docs = [(r[2] or "", failed(r, rows), *marks.get(r[0], (None, None))) for r in rows]
    out, total = {}, {}
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            for step, f in enumerate(order, 1):
                gone, stay = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                fails = [d for d in docs if d[0] == part and f in d[1]]
                total[part, f] = total.get((part, f), 0) + len(gone)
                out[part, "".join(order), step] = [len(stay), len(gone), len(fails) - len(gone), sum(d[1] == {f} for d in fails),
                                                   sum(d[2] == 1 for d in gone), sum(d[3] == 1 for d in gone)]
                left = stay
    return {(*k, *v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def made_up(n):
    rng = random.Random(4)
    pool = [f"word{i}" for i in range(400)] + ["SHOUT"] * 20 + ["über", "a b"]
    texts = [None, "", "   ", "A", "x|y", "same same same"]
    for _ in range(n):
        chosen = rng.choices(pool[:rng.choice([60, 420])], k=rng.choice([5, 99, 100, 130]))
        texts.append(" ".join(chosen).upper() if rng.random() < 0.2 else "\n".join(chosen) + rng.choice(["", " #", " "]))
    texts += rng.choices(texts, k=n // 2)
    return [(i, t, rng.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]


def test_equals_plain_version(spark):
    rows = made_up(90)
    labels = [(i, i % 3 == 0, i % 7 == 0) for i in range(0, len(rows), 2)] + [(0, True, False), (10 ** 6, True, True)]
    labels = [(i, int(q), int(t)) for i, q, t in labels]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, lang string, quality int, part int")
    counts = filter_audit.failure_counts(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = [tuple(r) for r in filter_audit.audit(counts).collect()]
    labels[0] = (0, 1, 1)  # of labels that repeat, the higher counts
    assert len(got) == len(set(got)) == 3 * 600
    assert set(got) == plain_version(rows, [x for x in labels if x != (0, 1, 0)])


def test_shapley_weights_equal_the_average_over_orders():
    for players in (2, 3, 5):
        weights = filter_audit.shapley_weights(players)
        worth = [Fraction(random.Random(c).randrange(100)) if c else Fraction(0) for c in range(1 << players)]
        for i in range(players):
            total = 0
            for order in permutations(range(players)):
                before = sum(1 << p for p in order[:order.index(i)])
                total += worth[before | 1 << i] - worth[before]
            assert sum(w * v for w, v in zip(weights[i], worth)) == total


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.failure_counts(docs, labels)).collect() == []
