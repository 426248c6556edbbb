"""Documents that hold passages of benchmark items, found by a prefix-filtered join on rare words.

Every item becomes windows of ten words (a shorter item is one window). A text
can only contain a window if it contains the window's rarest word, so windows
are listed under that one word, by counts over all documents. A document is
compared with a window only where that word stands in it, only if the whole
window fits there (bounds on length and position), and then word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import words as w
from pitwall.sources.tables import read_table

#: Words of a window.
WINDOW = 10
#: Bytes of benchmark text that one pass over the documents looks for. A larger benchmark takes more passes.
ITEM_BYTES = 16 << 20
#: Places that are compared with windows at a time.
PLACES = 1 << 20

Batches = Iterator[pa.RecordBatch]


class Windows(NamedTuple):
    words: np.ndarray  # one row of word hashes for each window, zeros after its end
    length: np.ndarray
    item: np.ndarray


class Listed(NamedTuple):
    windows: Windows  # in the order of their rarest words
    lead: np.ndarray  # position of the rarest word in its window
    rare: np.ndarray  # the rarest words, each once, sorted
    begin: np.ndarray  # first window and number of windows of each
    count: np.ndarray


def item_windows(items: pa.Table) -> Windows:
    """All windows of the items."""
    words, offsets = w.hashed_words(items.column("text").combine_chunks(), w.ALPHANUMERIC_LOWER)
    size = np.diff(offsets)
    number = np.where(size > 0, np.maximum(size - WINDOW + 1, 1), 0)
    item = np.repeat(np.arange(len(size)), number)
    start = w.ranges(offsets[:-1], number)
    length = np.minimum(size[item], WINDOW)
    at = start[:, None] + np.arange(WINDOW)
    inside = np.arange(WINDOW) < length[:, None]
    found = np.where(inside, np.r_[words, np.zeros(WINDOW, np.uint64)][at], np.uint64(0))
    return Windows(found, length, items.column("item_id").to_numpy()[item])


def word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often all documents hold each word of a sorted vocabulary."""

    def run(batches: Batches) -> Batches:
        total = np.zeros(len(vocabulary), np.int64)
        for part in (part for batch in batches for part in w.slices(batch, "text")):
            words, _ = w.hashed_words(part.column("text"), w.ALPHANUMERIC_LOWER)
            at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            total += np.bincount(at[vocabulary[at] == words], minlength=len(vocabulary))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    counts = np.zeros(len(vocabulary), np.int64)
    if len(vocabulary):
        found = docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
        counts[found.column("word").to_numpy()] = found.column("n").to_numpy()
    return counts


def listed_by_rarity(windows: Windows, vocabulary: np.ndarray, counts: np.ndarray) -> Listed:
    """Windows listed under their rarest word; ties go to the smaller hash."""
    rank = np.empty(len(vocabulary), np.int64)
    rank[np.lexsort((vocabulary, counts))] = np.arange(len(vocabulary))
    inside = np.arange(WINDOW) < windows.length[:, None]
    ranks = np.where(inside, np.r_[rank, 0][np.searchsorted(vocabulary, windows.words)], len(vocabulary))
    lead = ranks.argmin(1)
    rarest = windows.words[np.arange(len(lead)), lead]
    order = np.argsort(rarest, kind="stable")
    rare, begin, count = np.unique(rarest[order], return_index=True, return_counts=True)
    return Listed(Windows(*(x[order] for x in windows)), lead[order], rare, begin, count)


def _found(words: np.ndarray, offsets: np.ndarray, listed: Listed) -> tuple[np.ndarray, np.ndarray]:
    """First word and window of every occurrence."""
    text = w.owners(offsets)
    token = np.minimum(np.searchsorted(listed.rare, words), len(listed.rare) - 1)
    places = np.flatnonzero(listed.rare[token] == words)
    parts = np.cumsum(listed.count[token[places]]) // PLACES
    starts, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for own in np.split(places, np.flatnonzero(np.diff(parts)) + 1):
        number = listed.count[token[own]]
        window = w.ranges(listed.begin[token[own]], number)
        place = np.repeat(own, number)
        start, length = place - listed.lead[window], listed.windows.length[window]
        fits = (start >= offsets[text[place]]) & (start + length <= offsets[text[place] + 1])
        start, window = start[fits], window[fits]
        for i in range(WINDOW):
            length = listed.windows.length[window]
            same = (i >= length) | (words[np.minimum(start + i, len(words) - 1)] == listed.windows.words[window, i])
            start, window = start[same], window[same]
        starts.append(start)
        windows.append(window)
    return np.concatenate(starts), np.concatenate(windows)


def _hits(listed: Listed) -> Callable[[Batches], Batches]:
    def lists(text: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()), pa.array(values))

    def run(batches: Batches) -> Batches:
        for part in (part for batch in batches for part in w.slices(batch, "text")):
            words, offsets = w.hashed_words(part.column("text"), w.ALPHANUMERIC_LOWER)
            start, window = _found(words, offsets, listed) if len(words) and len(listed.rare) else (np.zeros(0, np.int64),) * 2
            hit = np.flatnonzero(w.covered(len(words), start, listed.windows.length[window]))
            text = w.owners(offsets)
            items = np.unique(np.stack([text[start], listed.windows.item[window]], 1), axis=0)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(np.diff(offsets)),
                    lists(text[hit], hit - offsets[text[hit]], part.num_rows),
                    lists(items[:, 0], items[:, 1], part.num_rows),
                ],
                ["doc_id", "n_words", "hits", "items"],
            )

    return run


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """What each document holds of the benchmark items.

    Words are runs of letters, digits and characters beyond ASCII, A-Z read as
    a-z. A word is hit if it lies in an occurrence of ten consecutive words of an
    item, or of a whole item of fewer. ``docs`` needs ``doc_id`` and ``text``,
    ``items`` needs ``item_id`` and ``text``; other columns are ignored, as are
    items without an id. Null texts have no words. Returns a row for each
    ``doc_id``: ``n_words``, ``n_hit`` and ``items``, the sorted ids of the items
    found. Rows that repeat an id are read as one document.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null")
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    docs = docs.select("doc_id", "text")
    found = None
    for i in range(passes):
        windows = item_windows(items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).toArrow())
        vocabulary = np.setdiff1d(windows.words, np.zeros(1, np.uint64))
        listed = listed_by_rarity(windows, vocabulary, word_counts(docs, vocabulary))
        hits = docs.mapInArrow(_hits(listed), "doc_id long, n_words long, hits array<long>, items array<long>")
        found = hits if found is None else found.union(hits)
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )


def benchmark_contamination(spark, data_dir: str) -> DataFrame:
    """Words of each document that stand in the ``benchmark`` items, with a digest of the items found."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
