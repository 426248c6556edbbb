"""Toxic documents by a chain of linear classifiers over informative words.

The categories are learnt one after another. Each classifier sees which informative
words and stems a text holds, and the probabilities of the categories
before it. In training those come from models that did not see the document
(out-of-fold), so a later classifier does not trust them more than it should.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import words as w
from pitwall.sources.sinks import materialized
from pitwall.sources.tables import read_table

#: Labelled documents that the chain is fitted on at most, chosen by a hash of their ids.
FIT_ROWS = 20_000
#: Words of each category in the first trial. Each further trial doubles them, for as long as that helps on unseen documents.
FIRST_WORDS = 125
#: Bytes of the beginnings by which inflected and compound words are recognised as well.
STEMS = (4, 6, 8)
#: A document counts as toxic from this probability on.
THRESHOLD = 0.3
FOLDS, STEPS, DECAY = 3, 300, 1e-4


class Chain(NamedTuple):
    categories: tuple[str, ...]
    vocabulary: np.ndarray  # sorted word hashes
    weights: list[np.ndarray]  # of the words, the earlier categories and the constant 1


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words and stems of the texts, and the text of each."""
    codes = w.ALPHANUMERIC_LOWER
    data, offsets = w.text_bytes(texts)
    starts, ends = w.word_edges(data, offsets, codes)
    owner = w.owners(np.searchsorted(starts, offsets))
    words, text = [w.word_hashes(data, starts, ends, codes)], [owner]
    for size in STEMS:
        long = ends - starts > size
        stems = w.word_hashes(data, starts[long], starts[long] + size, codes)
        words.append(stems + np.uint64(size))
        text.append(owner[long])
    words, text = np.concatenate(words), np.concatenate(text)
    order = np.lexsort((words, text))
    words, text = words[order], text[order]
    new = np.r_[True, (words[1:] != words[:-1]) | (text[1:] != text[:-1])][: len(words)]
    return words[new], text[new]


def _held(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and place in the vocabulary of each known word that a text holds."""
    words, text = _distinct_words(texts)
    at = np.minimum(np.searchsorted(vocabulary, words), max(len(vocabulary) - 1, 0))
    known = vocabulary[at] == words if len(vocabulary) else np.zeros(len(words), bool)
    return text[known], at[known]


def _product(text: np.ndarray, word: np.ndarray, extra: np.ndarray, weights: np.ndarray) -> np.ndarray:
    n = len(weights) - extra.shape[1]
    return np.bincount(text, weights[:n][word], len(extra)) + extra @ weights[n:]


def _fit_linear(text: np.ndarray, word: np.ndarray, extra: np.ndarray, y: np.ndarray, n: int) -> np.ndarray:
    """Logistic regression by accelerated gradient steps; columns are ``n`` words, then ``extra``."""

    def back(r: np.ndarray) -> np.ndarray:
        return np.r_[np.bincount(word, r[text], n), extra.T @ r] / len(y)

    weights = before = np.zeros(n + extra.shape[1])
    # a bound on the curvature along each weight: rare words take longer steps than frequent ones
    rate = 1 / (back(_product(text, word, extra, np.ones(len(weights)))) / 4 + DECAY)
    for i in range(STEPS):
        ahead = weights + i / (i + 3) * (weights - before)
        slope = back(1 / (1 + np.exp(-_product(text, word, extra, ahead))) - y) + DECAY * ahead
        before, weights = weights, ahead - rate * slope
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _word_counts(docs: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Documents with each word or stem, and those of each category among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in w.slices(batch, "text")):
            words, text = _distinct_words(part.column("text"))
            words, at = np.unique(words, return_inverse=True)
            y = [part.column(c).to_numpy()[text] for c in categories]
            counts = [np.bincount(at, minlength=len(words)), *(np.bincount(at, x, len(words)).astype(np.int64) for x in y)]
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), *map(pa.array, counts)], ["word", "n", *categories])

    kinds = ", ".join(f"`{c}` long" for c in ("word", "n", *categories))
    counts = docs.mapInArrow(run, kinds).groupBy("word").agg(*[F.sum(c).alias(c) for c in ("n", *categories)])
    return materialized(counts, "word_counts")


def _informative_words(docs: DataFrame, counts: DataFrame, categories: Sequence[str], size: int) -> np.ndarray:
    """The ``size`` words whose presence says most about each category, by their log-likelihood ratio."""
    total = docs.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    found = [np.zeros(0, np.uint64)]
    for c in categories:
        share = max(total[c] or 0, 1) / max(total["n"], 1)
        on, off = F.col(c), F.col("n") - F.col(c)
        ratio = on * F.log((on + 0.01) / (F.col("n") * share)) + off * F.log((off + 0.01) / (F.col("n") * (1 - share) + 0.01))
        best = counts.orderBy(ratio.desc(), "word").limit(size).select("word").toArrow()
        found.append(best.column("word").to_numpy().view(np.uint64))
    return np.unique(np.concatenate(found))


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], rows: int = FIT_ROWS) -> Chain:
    """Learn the 0 or 1 columns ``categories`` of ``labels``, in their order, from at most ``rows`` documents.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id``. Rows of
    labels with a null in one of these are left out, and repeated ones count as often
    as they stand there. The number of words is the one with the least log loss on
    documents that a model has not seen.
    """
    labels = labels.select("doc_id", *[F.col(c).cast("long").alias(c) for c in categories]).dropna()
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id", *categories).limit(rows)
    docs = materialized(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity_fit")  # at most ``rows`` labels
    counts, size = _word_counts(docs, categories), FIRST_WORDS
    best, least = _fit_with(docs, _informative_words(docs, counts, categories, size), categories)
    while True:
        size *= 2
        vocabulary = _informative_words(docs, counts, categories, size)
        if len(vocabulary) == len(best.vocabulary):
            return best
        chain, loss = _fit_with(docs, vocabulary, categories)
        if loss >= least:
            return best
        best, least = chain, loss


def _fit_with(docs: DataFrame, vocabulary: np.ndarray, categories: Sequence[str]) -> tuple[Chain, float]:
    """The chain over these words, and its log loss on documents left out of the fit."""

    @F.arrow_udf("array<int>")
    def held(texts: pa.Array) -> pa.Array:
        out = []
        for part in w.slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            text, word = _held(part.column("text"), vocabulary)
            out += np.split(word.astype(np.int32), np.searchsorted(text, np.arange(1, part.num_rows)))
        return pa.array(out, pa.list_(pa.int32()))

    found = docs.select("doc_id", *categories, held("text").alias("held")).toArrow().sort_by([("doc_id", "ascending")])
    n = found.num_rows
    lists = found.column("held").combine_chunks()
    text, word = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
    extra, weights, loss = np.zeros((n, 0)), [], 0.0
    fold = np.arange(n) % FOLDS
    for c in categories:
        y, own = found.column(c).to_numpy(), np.c_[extra, np.ones(n)]
        weights.append(_fit_linear(text, word, own, y, len(vocabulary)) if n else np.zeros(len(vocabulary) + own.shape[1]))
        unseen = np.zeros(n)
        for k in range(FOLDS if n else 0):
            rest = np.flatnonzero(fold != k)
            place = np.full(n, -1)
            place[rest] = np.arange(len(rest))
            inside = place[text] >= 0
            model = _fit_linear(place[text[inside]], word[inside], own[rest], y[rest], len(vocabulary)) if len(rest) else weights[-1] * 0
            unseen = np.where(fold == k, _sigmoid(_product(text, word, own, model)), unseen)
        extra = np.c_[extra, unseen]
        loss -= np.log(np.maximum(np.where(y == 1, unseen, 1 - unseen), 1e-12)).sum()
    return Chain(tuple(categories), vocabulary, weights), loss


def toxicity_scores(text: str, chain: Chain) -> Column:
    """A struct with the probability of each category; null counts as an empty text."""

    @F.arrow_udf(", ".join(f"`{c}` double" for c in chain.categories))
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros((0, len(chain.categories)))]
        for part in w.slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            own, word = _held(part.column("text"), chain.vocabulary)
            extra = np.zeros((part.num_rows, 0))
            for weights in chain.weights:
                p = _sigmoid(_product(own, word, np.c_[extra, np.ones(part.num_rows)], weights))
                extra = np.c_[extra, p]
            out.append(extra)
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(out).T.copy()], list(chain.categories))

    return score(text)


def toxic_documents(spark, data_dir: str) -> DataFrame:
    """Documents judged toxic, with their scores.

    The labels hold one kind of toxicity. The chain judges first whether a text is
    junk, whose odd words would otherwise mislead the second classifier.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").withColumn("junk", 1 - F.col("quality"))
    chain = fit_chain(docs, labels, ("junk", "toxic"))
    scored = docs.select("doc_id", toxicity_scores("text", chain).alias("p"))
    return scored.where(F.col("p.toxic") >= THRESHOLD).select("doc_id", F.col("p.toxic").alias("toxic"), F.col("p.junk").alias("junk"))
