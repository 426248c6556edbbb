"""Periodic runs of words, found in an enhanced suffix array by the branching-tandem test.

A run is a stretch in which every word equals the one a period before it, such as
a line that a page repeats over and over. The last two turns of a run form a
square that no word to the right continues. Its two halves begin suffixes of
different children of one LCP interval, whose depth is the period. So:

1. For every LCP interval, each suffix ``i`` of all children but the largest asks
   the inverse suffix array whether ``i + depth`` or ``i - depth`` lies in the
   interval as well.
2. Each square found is rotated to the left as far as the words allow, and
   squares that reach the same stretch are one run.

Intervals are ranges of arrays, never nodes of a tree, and all texts of an Arrow
batch go through the same NumPy calls. A word that a text holds fewer than
``turns`` times cannot lie in a run and ends it, so of usual prose only
small parts enter the suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import words as w

#: A run has at least so many words, and so many times its period.
LEAST_WORDS, LEAST_TURNS = 6, 4
#: Bytes of text that share a suffix array.
BATCH = 4 << 20


class SuffixArray(NamedTuple):
    order: np.ndarray  # suffixes by rank
    ranks: list[np.ndarray]  # ranks[k]: equal for suffixes that share their first 2**k symbols; the last is the inverse array
    common: np.ndarray  # symbols that each suffix shares with the next one in order


def suffix_array(symbols: np.ndarray) -> SuffixArray:
    """By prefix doubling; only suffixes that are not yet told apart are sorted again.

    Every repeated stretch must be followed by a symbol that occurs once.
    """
    n = len(symbols)
    _, same, size = np.unique(symbols, return_inverse=True, return_counts=True)
    ranks = [(np.cumsum(size) - size)[same].astype(np.int32)]
    open_, step = np.flatnonzero(size[same] > 1), 1
    while len(open_):
        rank = ranks[-1].copy()
        keys = rank[open_].astype(np.int64) * n + rank[open_ + step]
        order = np.argsort(keys, kind="stable")
        open_, keys = open_[order], keys[order]
        group, part = keys // n, np.r_[True, keys[1:] != keys[:-1]]
        begin = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        own = begin[np.cumsum(np.r_[True, group[1:] != group[:-1]]) - 1]
        parts = np.flatnonzero(part)
        size = np.diff(np.r_[parts, len(keys)])
        rank[open_] = group + np.repeat(parts, size) - own
        ranks.append(rank)
        open_, step = open_[np.repeat(size > 1, size)], 2 * step
    order = np.empty(n, np.int64)
    order[ranks[-1]] = np.arange(n)
    common = np.zeros(max(n - 1, 0), np.int64)
    for k in reversed(range(len(ranks) - 1)):
        common += (ranks[k][order[:-1] + common] == ranks[k][order[1:] + common]).astype(np.int64) << k
    return SuffixArray(order, ranks, common)


def _first_below(values: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For each index the next one whose value is below the limit given for it, else the length."""
    n, lows = len(values), [values]
    while 2 << len(lows) <= 2 * n:
        half = 1 << len(lows) - 1
        lows.append(np.minimum(lows[-1][:-half], lows[-1][half:]))
    at = np.arange(1, n + 1)
    for k in reversed(range(len(lows))):
        fits = np.flatnonzero(at + (1 << k) <= n)
        fits = fits[lows[k][at[fits]] >= limit[fits]]
        at[fits] += 1 << k
    return at


def _smaller_children(common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Children of all LCP intervals but the largest of each: first, size, and the interval's first, last and depth."""
    after = _first_below(common, common)
    before = len(common) - 1 - _first_below(common[::-1], common[::-1])[::-1]
    child_end = _first_below(common, common + 1)
    same_before = len(common) - 1 - _first_below(common[::-1], common[::-1] + 1)[::-1]
    at = np.flatnonzero(common > 0)
    leftmost = at[same_before[at] == before[at]]
    first = np.r_[at + 1, before[leftmost] + 1]
    size = np.r_[child_end[at] - at, leftmost - before[leftmost]]
    at = np.r_[at, leftmost]
    low, high = before[at] + 1, after[at]
    order = np.lexsort((size, high, low))
    low, high = low[order], high[order]
    smaller = order[:-1][(low[1:] == low[:-1]) & (high[1:] == high[:-1])]
    at = at[smaller]
    return first[smaller], size[smaller], before[at] + 1, after[at], common[at]


def _squares(symbols: np.ndarray, suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square that the symbol after it does not continue."""
    first, size, low, high, depth = _smaller_children(suffixes.common)
    i = suffixes.order[w.ranges(first, size)]
    low, high, depth = (np.repeat(x, size) for x in (low, high, depth))
    starts, halves = [], []
    for other in (i + depth, i - depth):
        inside = np.flatnonzero((other >= 0) & (other < len(symbols)))
        rank = suffixes.ranks[-1][other[inside]]
        inside = inside[(rank >= low[inside]) & (rank <= high[inside])]
        start, half = np.minimum(i, other)[inside], depth[inside]
        ends = symbols[start + half] != symbols[start + 2 * half]
        starts.append(start[ends])
        halves.append(half[ends])
    return np.concatenate(starts), np.concatenate(halves)


def find_runs(words: np.ndarray, offsets: np.ndarray, least: int = LEAST_WORDS, turns: int = LEAST_TURNS) -> tuple[np.ndarray, ...]:
    """Text, first word, length and smallest period of every run, in this order.

    ``words`` are the word hashes of all texts and ``offsets`` the n + 1 bounds of
    the texts among them. ``turns`` must be at least 2.
    """
    text = w.owners(offsets)
    _, word, held = np.unique(words + w.mix(text.astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    starts, ends = w.word_edges((held[word] >= turns).astype(np.uint8), offsets, np.arange(2))
    long = ends - starts >= least
    starts, size = starts[long], (ends - starts)[long] + 1
    if not len(starts):
        return (np.zeros(0, np.int64),) * 4
    place = w.ranges(starts, size)
    stops = np.cumsum(size) - 1
    symbols = word[np.minimum(place, len(word) - 1)]
    symbols[stops] = len(held) + np.arange(len(stops))  # each stretch ends with a symbol of its own

    suffixes = suffix_array(symbols)
    start, period = _squares(symbols, suffixes)
    end = start + 2 * period
    for k in reversed(range(len(suffixes.ranks))):
        back = start - (1 << k)
        same = np.flatnonzero(back >= 0)
        same = same[suffixes.ranks[k][back[same]] == suffixes.ranks[k][back[same] + period[same]]]
        start[same] = back[same]
    length = end - start
    run = length >= np.maximum(least, turns * period)
    start, length, period = start[run], length[run], period[run]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])][: len(start)]  # a multiple of the period comes second
    start, length, period = place[start[new]], length[new], period[new]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    return text[start], start - offsets[text[start]], length, period


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS, turns: int = LEAST_TURNS) -> DataFrame:
    """Each document with its periodic runs, and its words without the repeated turns.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row, repeated and null ids included: ``doc_id``; ``n_words``, the words
    that white space separates (0 for null and empty texts); ``runs``, an array of
    ``start`` (word number from 0), ``length`` and ``period`` by start, then period;
    and ``collapsed``, the words left when each run keeps its first turn only,
    joined by single spaces. A run has at least ``least`` words and ``turns`` times
    its period. A text is handled whole, with about 200 bytes of memory per
    word that it repeats.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in w.slices(batch, "text", BATCH)):
            words, offsets = w.hashed_words(part.column("text"), w.SPACED)
            text, start, length, period = find_runs(words, offsets, least, turns)
            gone = w.covered(len(words), offsets[text] + start + period, length - period)
            kept = [w.kept_words(x.as_py(), gone[a:b]).decode() for x, a, b in zip(part.column("text"), offsets, offsets[1:])]
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
            bounds = pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(bounds, runs), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its strongest one, and digests of all runs and of what is left.

    The strongest run has the highest ratio of length to period; of equal ones the
    first, then that with the shortest period. Its columns are null where there is
    no run. ``runs_sha256`` is over one line ``start,length,period`` per run.
    """
    ratio = F.transform(
        "runs",
        lambda r: F.struct(
            (r["length"] / r["period"]).alias("ratio"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")
        ),
    )
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    best = F.col("best")
    return (
        collapse_runs(docs)
        .withColumn("best", F.array_max(ratio))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-best["start"]).alias("start"),
            best["length"].alias("length"),
            (-best["period"]).alias("period"),
            F.floor(1000 * best["length"] / -best["period"]).alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
