"""Toxicity of texts from character n-grams.

A word is the mean of the vectors of itself and its character n-grams, so an
unseen misspelling shares most of them.  Word vectors are averaged over a
text's most toxic words and a linear softmax turns the mean into two classes;
vectors and softmax are trained together.  A few words then count as much in a
long text as in a short one, wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seedsight.llm.encoding import in_parts
from seedsight.llm.tables import read
from seedsight.llm.words import character_ngrams, sums

BUCKETS = 1 << 18
DIMENSIONS = 8
#: a text is judged by so many of its words
WORST = 4
#: the word itself counts as much as so many of its n-grams
WHOLE = 3
#: n-grams of fewer texts say nothing: they would only mark the texts that have them
LEAST_TEXTS = 8
#: toxic and clean texts to learn from, at most, and the longest of them in characters
SAMPLE = (1000, 3000)
SAMPLE_CHARS = 20_000
#: words whose n-grams are handled at a time, to bound memory
PART = 20_000
MARKS = ".,;:!?|#%&*$()[]{}\"'`~^_-+=/\\<>@"


class Vocabulary(NamedTuple):
    """The buckets of some words: of their n-grams, where each word's begin (with a last entry), and of the words themselves."""

    grams: np.ndarray
    starts: np.ndarray
    whole: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Vocabulary:
        plain = pa.compute.utf8_lower(pa.compute.utf8_trim(words, MARKS))
        whole = np.array([xxhash.xxh3_64_intdigest(w) % BUCKETS for w in plain.to_pylist()], np.int64)
        parts = [character_ngrams(plain[i:i + PART], range(3, 6), BUCKETS) for i in range(0, len(plain), PART)]
        sizes = np.concatenate([np.zeros(1, np.int64), *(np.diff(starts) for _, starts in parts)])
        return cls(np.concatenate([np.empty(0, np.int32), *(grams.astype(np.int32) for grams, _ in parts)]), np.cumsum(sizes), whole)

    def means(self, weights: np.ndarray) -> np.ndarray:
        """The mean weight of each word's buckets."""
        total = WHOLE * weights[self.whole]
        for a in range(0, len(total), PART):
            starts = self.starts[a:a + PART + 1]
            total[a:a + PART] += sums(weights[self.grams[starts[0]:starts[-1]]], starts - starts[0])
        return total / self.sizes

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.starts) + WHOLE

    def spread(self, by_word: np.ndarray) -> np.ndarray:
        """What each bucket gets if every word deals out its value evenly."""
        share = by_word / self.sizes
        total = WHOLE * np.bincount(self.whole, share, BUCKETS)
        for a in range(0, len(share), PART):
            starts = self.starts[a:a + PART + 1]
            total += np.bincount(self.grams[starts[0]:starts[-1]], np.repeat(share[a:a + PART], np.diff(starts)), BUCKETS)
        return total


class Texts(NamedTuple):
    """Distinct words of some texts, and every pair of a text and one of its words, each once and by text."""

    words: pa.Array
    text: np.ndarray
    word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Texts:
        lists = pa.compute.utf8_split_whitespace(pa.compute.fill_null(texts, ""))
        coded = lists.flatten().dictionary_encode()
        row = np.repeat(np.arange(len(texts)), np.asarray(pa.compute.list_value_length(lists)))
        pairs = np.sort(row.astype(np.int64) << 32 | np.asarray(coded.indices))
        pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]])] if len(pairs) else pairs
        text, word = pairs >> 32, pairs & 0xFFFFFFFF
        real = np.asarray(pa.compute.not_equal(coded.dictionary, ""))[word]  # spaces at a text's ends leave empty words
        return cls(coded.dictionary, text[real].astype(np.int32), word[real].astype(np.int32))

    def worst(self, values: np.ndarray) -> np.ndarray:
        """Places of the WORST pairs of each text, by the ``values`` of all pairs."""
        if not len(values):
            return np.empty(0, np.int64)
        opens = np.concatenate([[True], self.text[1:] != self.text[:-1]])
        heads, owner = np.flatnonzero(opens), np.cumsum(opens) - 1
        left, chosen = values.astype(float), []
        for _ in range(WORST):
            top = np.maximum.reduceat(left, heads)
            hit = np.flatnonzero((left == top[owner]) & (left > -np.inf))[::-1]
            first = np.full(len(heads), -1)
            first[owner[hit]] = hit  # of equal ones the first, which is written last
            chosen.append(first[first >= 0])
            left[chosen[-1]] = -np.inf
        return np.concatenate(chosen)


class Model(NamedTuple):
    """Each bucket's share in the difference of the two classes, and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of the toxic class for each text; 0 without words."""
        found = Texts.of(texts)
        values = Vocabulary.of(found.words).means(self.weights)[found.word] if len(found.words) else np.zeros(0)
        worst = found.worst(values)
        n = np.bincount(found.text[worst], minlength=len(texts))
        mean = np.bincount(found.text[worst], values[worst], len(texts)) / np.maximum(n, 1)
        return np.where(n > 0, chance(mean + self.bias), 0.0)


def chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def train(texts: list[str], toxic: np.ndarray, rounds: int = 50, seed: int = 0) -> Model:
    """Fit the vectors and the softmax to labelled texts; without toxic ones nothing is toxic.

    Every round finds each text's worst words and follows the gradient of the
    log loss there and, in the first half, in the mean of all its words as well."""
    found = Texts.of(pa.array(texts, pa.string()))
    if not toxic[np.isin(np.arange(len(texts)), found.text)].any():
        return Model(np.zeros(BUCKETS, np.float32), -20.0)
    vocabulary = Vocabulary.of(found.words)
    held = np.bincount(found.text, minlength=len(texts))
    often = np.bincount(found.word, minlength=len(found.words))
    # texts with two words of a bucket count twice
    known = vocabulary.spread(often * vocabulary.sizes) >= LEAST_TEXTS
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32) * known[:, None]
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2))
    bias = np.zeros(2)
    parts = [vectors, softmax, bias]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    balance = np.where(toxic == 1, 0.25 / toxic.sum(), 0.75 / max(1, (toxic == 0).sum())) * (held > 0)
    everything = np.arange(len(found.text))
    for step in range(1, rounds + 1):
        side = softmax[:, 1] - softmax[:, 0]
        values = vocabulary.means(vectors @ side)[found.word]
        by_word, grad_bias = np.zeros(len(found.words)), 0.0
        for chosen in [found.worst(values)] + [everything] * (step <= rounds // 2):
            text = found.text[chosen]
            n = np.maximum(np.bincount(text, minlength=len(texts)), 1)
            error = (chance(np.bincount(text, values[chosen], len(texts)) / n + bias[1] - bias[0]) - toxic) * balance
            by_word += np.bincount(found.word[chosen], (error / n)[text], len(by_word))
            grad_bias += error.sum()
        by_gram = vocabulary.spread(by_word) * known
        lean = vectors.T @ by_gram
        grads = [by_gram[:, None] * side, np.stack([-lean, lean], 1), np.array([-grad_bias, grad_bias])]
        for part, grad, m, v in zip(parts, grads, means, squares):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            part -= 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    return Model((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", sample: tuple[int, int] = SAMPLE) -> Model:
    """A model from at most ``sample`` toxic and clean labelled rows of
    ``docs``, drawn by a hash of the id.  Rows without a label are passed over."""
    clean, toxic = (labels.where(F.col(label_col) == value).select(id_col, label_col).distinct()
                    .orderBy(F.xxhash64(id_col), id_col).limit(most) for value, most in ((0, sample[1]), (1, sample[0])))
    chosen = clean.union(toxic)  # as many rows as the sample at most
    rows = (docs.select(id_col, text_col).where(F.length(text_col) <= SAMPLE_CHARS)
            .join(F.broadcast(chosen), id_col).select(id_col, text_col, label_col).collect())
    rows.sort(key=lambda r: (str(r[0]), r[1]))
    return train([r[1] for r in rows], np.array([r[2] for r in rows], np.int64))


def _scores(docs: DataFrame, model: Model, text_col: str, schema: StructType, below: float | None) -> DataFrame:
    """``docs`` with a last column of scores, or, with ``below``, the rows that score less."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, place):
            scores = pa.array(model.scores(batch.column(place)))
            if below is None:
                yield pa.RecordBatch.from_arrays([*batch.columns[:place], scores], schema.names)
            else:
                yield batch.filter(pa.compute.less(scores, below))

    place = docs.columns.index(text_col)
    return docs.mapInArrow(run, schema)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``score``, from 0 to 1, of every row; texts without words and null texts get 0."""
    schema = docs.select(id_col).schema.add("score", "double")
    return _scores(docs.select(id_col, text_col), model, text_col, schema, None)


def keep_below(docs: DataFrame, model: Model, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``threshold``."""
    return _scores(docs, model, text_col, docs.schema, threshold)


def held_out(id_: Column) -> Column:
    """A quarter of all ids, whose labels no model learns from."""
    return F.crc32(id_.cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every document by a model of the labels that are not held out."""
    docs = read(spark, folder, "documents")
    model = learn(docs, read(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                     (F.col("score") >= threshold).cast("int").alias("predicted"))
