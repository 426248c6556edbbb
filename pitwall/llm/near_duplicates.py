"""Near-duplicate documents: MinHash coordinates post documents to lists, whole sets confirm the links.

1. Each text becomes its set of word shingles. Documents with equal sets form
   one class, so exact copies never meet in a list.
2. A class is posted under its first few (coordinate, value) pairs: the prefix
   that a similar pair shares with near certainty.
3. Inside a list, classes are merged when their signatures agree in enough
   coordinates. A class that is merged already is skipped, so a list of copies
   costs one comparison per class, not one per pair.
4. Merged classes are candidates. Their whole sets are compared, again with
   merged ones skipped, and only true links join documents.

Lists and candidate groups above a fixed size are cut into blocks, and each
pair of blocks is a group of its own: tasks stay small and no pair is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import words as w
from pitwall.llm.components import components
from pitwall.llm.groups import column, group_bounds, grouped, whole_groups
from pitwall.sources.sinks import materialized
from pitwall.sources.tables import read_table

#: Coordinates of a signature, each kept as one byte.
COORDINATES = 64
#: Share of true pairs that may share no list, and share that may agree in too few coordinates.
LOST = 5e-9, 5e-8
#: Classes of a list, and shingles of a candidate group, that one block holds.
LIST_BLOCK, SET_BLOCK = 2048, 250_000


def coordinates_needed(percent: int) -> tuple[int, int]:
    """Coordinates under which a class is posted, and in which candidates must agree, for pairs from ``percent`` similarity on.

    Each coordinate of a pair agrees with the probability of its similarity. For 80
    per cent these are 12 and 32 of 64 coordinates.
    """
    p = min(max(percent, 1), 99) / 100
    posted = min(COORDINATES, math.ceil(math.log(LOST[0]) / math.log(1 - p)))
    fewer, agreeing = 0.0, 0
    while fewer <= LOST[1]:
        fewer += math.comb(COORDINATES, agreeing) * p**agreeing * (1 - p) ** (COORDINATES - agreeing)
        agreeing += 1
    return posted, agreeing - 1


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and the offsets of the texts among them.

    A text of fewer words than ``length`` is one shingle; one without words has none.
    """
    words, offsets = w.hashed_words(texts, w.SPACED_LOWER)
    hashes, _, text = w.windows(words, offsets, length)
    parts, of = [hashes], [text]
    for n in range(1, length):
        short = np.flatnonzero(np.diff(offsets) == n)
        whole = words[offsets[short][:, None] + np.arange(n)].ravel()
        parts.append(w.sequence_hashes(whole, n)[::n] if len(short) else whole)
        of.append(short)
    hashes, text = np.concatenate(parts), np.concatenate(of)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])][: len(hashes)]
    return hashes[new], np.searchsorted(text[new], np.arange(len(offsets)))


def set_ids(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(w.mix(shingles))])
    return w.mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def _signatures(length: int, shared: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    salts = w.mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in w.slices(batch, "text", 1 << 20)):
            shingles, offsets = shingle_sets(part.column("text"), length)
            full = np.flatnonzero(np.diff(offsets))
            least = np.zeros((part.num_rows, COORDINATES), np.uint64)
            for i, salt in enumerate(salts if len(full) else ()):
                least[full, i] = np.minimum.reduceat((shingles ^ salt) * (salt | np.uint64(1)), offsets[full])
            least = w.mix(least + salts)
            posted = pa.array(least[:, :shared].ravel().view(np.int64))
            signature = (least >> np.uint64(56)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(np.diff(offsets)),
                    pa.array(set_ids(shingles, offsets)),
                    pa.ListArray.from_arrays(np.arange(0, len(posted) + 1, shared, dtype=np.int32), posted),
                    pa.array([x.tobytes() for x in signature], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_id", "posted", "signature"],
            )

    return run


def merged(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, np.ndarray]]:
    """Links that join the items ``0 .. n - 1`` as all similar pairs would.

    ``similar(i, rest)`` tells which of the items ``rest``, which no link has reached yet, item ``i`` links to.
    """
    links, rest = [], np.arange(n)
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            hit = similar(i, rest)
            if hit.any():
                links.append((i, rest[hit]))
                reached.extend(rest[hit].tolist())
                rest = rest[~hit]
    return links


def _edges(ids: np.ndarray, links: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
    a = np.concatenate([np.zeros(0, np.int64), *(np.full(len(to), ids[i]) for i, to in links)])
    b = np.concatenate([np.zeros(0, np.int64), *(ids[to] for _, to in links)])
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _candidates(batches: Iterator[pa.RecordBatch], agreeing: int) -> Iterator[pa.RecordBatch]:
    """Links between classes of one list whose signatures agree in at least ``agreeing`` coordinates."""
    for table in whole_groups(batches, "part"):
        ids = column(table, "set_id").to_numpy()
        signatures = w.text_bytes(column(table, "signature"))[0].reshape(-1, COORDINATES)
        starts, sizes = group_bounds(column(table, "part").to_numpy())
        first = starts[sizes == 2]
        agree = (signatures[first] == signatures[first + 1]).sum(1) >= agreeing
        yield _edges(ids, [(i, np.array([i + 1])) for i in first[agree]])
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            own = signatures[start : start + size]
            found = merged(size, lambda i, rest, own=own: (own[rest] == own[i]).sum(1) >= agreeing)
            yield _edges(ids[start : start + size], found)


def _confirmed(length: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def links(group: pa.Table) -> pa.RecordBatch:
        shingles, offsets = shingle_sets(column(group, "text"), length)
        ids, sizes = column(group, "set_id").to_numpy(), np.diff(offsets)
        sizes = np.where(set_ids(shingles, offsets) == ids, sizes, 1 << 40)  # another text under a repeated id
        _, shingles = np.unique(shingles, return_inverse=True)
        holders = w.owners(offsets)[np.argsort(shingles, kind="stable")]
        held = np.bincount(shingles)
        begin = np.cumsum(held) - held

        def similar(i: int, rest: np.ndarray) -> np.ndarray:
            own = shingles[offsets[i] : offsets[i + 1]]
            common = np.bincount(holders[w.ranges(begin[own], held[own])], minlength=len(ids))[rest]
            return 100 * common >= percent * (sizes[i] + sizes[rest] - common)

        return _edges(ids, merged(len(ids), similar))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            starts, sizes = group_bounds(column(table, "part").to_numpy())
            for start, size in zip(starts, sizes, strict=True):
                yield links(table.slice(start, size))

    return run


def _in_blocks(df: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Add ``part``: a group for every pair of blocks of a ``key``; each row is in one part per block of its key."""
    return (
        df.withColumn("_blocks", blocks.cast("long"))
        .withColumn("_own", F.pmod(F.xxhash64("set_id"), F.col("_blocks")))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
        .withColumn("part", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .drop("_blocks", "_own", "_other")
    )


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Two documents are linked when their sets of ``length``-word shingles have
    at least ``percent`` per cent of their union in common. Needs the columns
    ``doc_id`` and ``text``; others are ignored. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by
    links) and ``kept`` (whether that is the row's own id). A document without
    words is linked with nothing. A row without an id gives no id to its group.
    """
    shared, agreeing = coordinates_needed(percent)
    rows = materialized(
        docs.select("doc_id", "text").mapInArrow(
            _signatures(length, shared),
            "doc_id long, n_shingles long, set_id long, posted array<long>, signature binary",
        ),
        "near_duplicates",
    )
    classes = materialized(
        rows.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("posted").alias("posted"),
            F.first("signature").alias("signature"),
        ),
        "near_duplicates",
    )
    posted = classes.select("set_id", F.explode("posted").alias("list"))
    lists = posted.groupBy("list").agg(F.count("*").alias("n")).where("n > 1")
    postings = posted.join(lists, "list").join(classes.select("set_id", "signature"), "set_id")
    postings = _in_blocks(postings, "list", F.ceil(F.col("n") / LIST_BLOCK)).select("part", "set_id", "signature")
    near = components(grouped(postings, "part").mapInArrow(partial(_candidates, agreeing=agreeing), "a long, b long"))

    near = near.union(near.select("component", "component").distinct())
    members = near.join(classes.select(F.col("set_id").alias("node"), "first_id", "n_shingles"), "node")
    members = members.withColumnRenamed("node", "set_id")
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("n"))
    texts = docs.select(F.col("doc_id").alias("first_id"), "text")
    members = texts.join(members.join(sizes, "component").drop("n_shingles"), "first_id")
    members = _in_blocks(members, "component", F.ceil(F.col("n") / SET_BLOCK)).select("part", "set_id", "text")
    links = components(grouped(members, "part").mapInArrow(_confirmed(length, percent), "a long, b long"))

    labelled = classes.select("set_id", "first_id").join(links.withColumnRenamed("node", "set_id"), "set_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "set_id"))
    lowest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labelled = labelled.join(lowest, "component").select("set_id", "component_id")
    return (
        rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
        .join(labelled, "set_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def document_groups(spark, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by four-word shingles, whole ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"), length=4)
