"""The language of texts, from the characters of their words.

Words are cut into character n-grams, which are weighted by how often a text
has them and how few texts do.  A softmax over their weighted sums gives the
probability of each language.  It is trained by following the regularised
leader, with an absolute penalty that leaves most n-grams without weight and a
quadratic one; a temperature then makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsight.llm.encoding import in_parts
from seedsight.llm.tables import read
from seedsight.llm.toxicity import held_out
from seedsight.llm.words import character_ngrams, sums

BUCKETS = 1 << 17
LONGEST = 4
UNKNOWN = "und"
#: texts of each language to learn from, at most, and the characters that a text may have
SAMPLE, SAMPLE_CHARS = 500, 20_000
ALPHA, BETA, ABSOLUTE, QUADRATIC = 0.5, 0.1, 0.002, 0.002


class Grams(NamedTuple):
    """Buckets of all n-grams of some words, and where each word's begin (with a last entry)."""

    buckets: np.ndarray
    starts: np.ndarray


def grams(words: pa.Array) -> Grams:
    return Grams(*character_ngrams(words, range(1, LONGEST + 1), BUCKETS))


class Texts(NamedTuple):
    """Distinct words of some texts, the word at each place, and where each text's begin (with a last entry)."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray


def split(texts: pa.Array) -> Texts:
    """The words of each text; null has none, nor do digits and signs count as words' characters."""
    only = pa.compute.replace_substring_regex(pa.compute.fill_null(texts, ""), r"[^\p{L}\p{M}]+", " ")
    lists = pa.compute.split_pattern(pa.compute.utf8_trim(only, " "), " ")
    coded = lists.flatten().dictionary_encode()
    starts = np.concatenate([[0], np.cumsum(np.asarray(pa.compute.list_value_length(lists)))])
    return Texts(coded.dictionary, np.asarray(coded.indices), starts)


class Model(NamedTuple):
    """Languages, the weight of each n-gram for each of them, and their biases; temperature is included."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """The probability of each language for each text."""
        found = split(texts)
        cut = grams(found.vocabulary)
        by_word = np.column_stack([sums(self.weights[cut.buckets], cut.starts), np.diff(cut.starts)])
        by_text = sums(by_word[found.words], found.starts)
        return softmax(by_text[:, :-1] / np.maximum(by_text[:, -1:], 1) + self.bias)


def softmax(values: np.ndarray) -> np.ndarray:
    e = np.exp(values - values.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def temperature(values: np.ndarray, truth: np.ndarray) -> float:
    """The number by which to divide ``values`` so that unseen texts are least surprising.

    Each truth counts as one of n + 2 texts short of certain: n texts without
    an error don't prove that there are none."""
    n, kinds = values.shape
    if not n or kinds < 2:
        return 1.0
    target = np.full((n, kinds), 1 / (n + 2) / (kinds - 1))
    target[np.arange(n), truth] = (n + 1) / (n + 2)
    return float(min(np.geomspace(0.05, 20, 121), key=lambda t: -(target * np.log(softmax(values / t) + 1e-300)).sum()))


def train(texts: list[str], languages: list[str], passes: int = 4, batch: int = 16, seed: int = 0) -> Model:
    """Fit the model; every fifth text only sets the temperature.  Without texts no language is known."""
    names = sorted(set(languages))
    if not names:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    truth = np.searchsorted(names, languages)
    found = split(pa.array(texts, pa.string()))
    cut = grams(found.vocabulary)
    sizes = np.diff(cut.starts)

    def counts(i: int) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of text ``i`` and the share of each in its n-grams."""
        words, often = np.unique(found.words[found.starts[i]:found.starts[i + 1]], return_counts=True)
        size = sizes[words]
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(cut.starts[words], size)
        buckets, place = np.unique(cut.buckets[at], return_inverse=True)
        total = np.bincount(place, np.repeat(often, size), len(buckets))
        return buckets, total / max(total.sum(), 1)

    rows = [counts(i) for i in range(len(texts))]
    rare = np.log((1 + len(rows)) / (1 + np.bincount(np.concatenate([b for b, _ in rows]), minlength=BUCKETS))) + 1
    # long texts have small shares of many n-grams: lengths of one let all learn at the same pace
    rows = [(b, s * rare[b]) for b, s in rows]
    scale = 1 / np.mean([np.linalg.norm(s) for _, s in rows if len(s)] or [1.0])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    kept_out, order = order[::5] if len(order) >= 50 else order[:0], np.array([i for k, i in enumerate(order) if k % 5 or len(order) < 50])
    lead, squares = np.zeros((BUCKETS + 1, len(names))), np.zeros((BUCKETS + 1, len(names)))  # the last row is the bias

    def weights(at: np.ndarray) -> np.ndarray:
        z = lead[at]
        w = -(z - np.sign(z) * ABSOLUTE) / ((BETA + np.sqrt(squares[at])) / ALPHA + QUADRATIC)
        return np.where(np.abs(z) > ABSOLUTE, w, 0)

    def example(i: int) -> tuple[np.ndarray, np.ndarray]:
        return np.append(rows[i][0], BUCKETS), np.append(rows[i][1] * scale, 1.0)

    for _ in range(passes):
        for start in range(0, len(order), batch):
            chosen = [(i, *example(i)) for i in order[start:start + batch]]
            at, place = np.unique(np.concatenate([b for _, b, _ in chosen]), return_inverse=True)
            now, gradient, begin = weights(at), np.zeros((len(at), len(names))), 0
            for i, b, s in chosen:
                own = place[begin:begin + len(b)]
                error = softmax((s @ now[own])[None])[0]
                error[truth[i]] -= 1
                gradient[own] += s[:, None] * error / len(chosen)
                begin += len(b)
            more = squares[at] + gradient ** 2
            lead[at] += gradient - (np.sqrt(more) - np.sqrt(squares[at])) / ALPHA * now
            squares[at] = more
        order = rng.permutation(order)
    final = weights(np.arange(BUCKETS + 1))
    values = np.array([s @ final[b] for b, s in map(example, kept_out)]).reshape(-1, len(names))
    heat = temperature(values, truth[kept_out])
    return Model(names, (final[:-1] * rare[:, None] * scale / heat).astype(np.float32), final[-1] / heat)


def learn(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> Model:
    """A model from at most ``sample`` rows of ``docs`` for each language, drawn by
    a hash of the id.  Rows without language or letters are passed over."""
    usable = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) <= SAMPLE_CHARS) & F.col(text_col).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in usable.groupBy(lang_col).count().collect()}  # one row a language
    share = F.create_map(*(x for name, n in counts.items() for x in (F.lit(name), F.lit(sample / n)))) if counts else F.lit(None)
    draw = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / (1 << 30)
    rows = usable.where(draw < share[F.col(lang_col)]).select(lang_col, text_col).collect() if counts else []
    rows.sort()
    return train([r[1] for r in rows], [r[0] for r in rows])


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``lang_pred`` and its probability ``score`` for every row.  Texts
    without a letter and null texts are UNKNOWN with score 0, as is every text
    if the model knows no language.  Other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = batch.column(1)
            known = np.asarray(pa.compute.fill_null(pa.compute.match_substring_regex(texts, r"\p{L}"), False)) & bool(model.languages)
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if known.any():
                found = model.probabilities(texts.filter(pa.array(known)))
                names[known] = np.array(model.languages, object)[found.argmax(axis=1)]
                scores[known] = found.max(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                             [id_col, "lang_pred", "score"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {dict(docs.dtypes)[id_col]}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by a model of the languages that are not held out."""
    docs = read(spark, folder, "documents")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
