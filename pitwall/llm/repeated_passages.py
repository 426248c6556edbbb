"""Removal of passages that repeat an earlier document, found by difference-cover anchors.

Any seven positions in a row hold one whose offset is in the cover {0, 1, 3}
modulo 7 in *both* of two documents, however the documents are shifted against
each other. So two equal passages of 13 words share an anchor: seven words
that begin at a cover position of each. Only the anchors of all documents are
compared. Around shared anchors, and nowhere else, the match is extended to
whole windows of 13 words, and those are compared in turn.

Both comparisons deal hashes out by value. Of many documents in one batch that
hold the same hash only the first is compared with other batches; the rest are
known to repeat it and are dealt out evenly, so a passage that a third of all
documents share does not gather in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import words as w
from pitwall.llm.groups import column, group_bounds, whole_groups
from pitwall.sources.tables import read_table

#: Words of a repeated passage.
WINDOW = 13
#: Every difference modulo PERIOD is the difference of two members of COVER.
PERIOD, COVER = 7, (0, 1, 3)
#: Words of an anchor: a window holds one at each of PERIOD positions.
ANCHOR = WINDOW - PERIOD + 1
#: Bytes of text that are hashed together.
BATCH = 8 << 20

Batches = Iterator[pa.RecordBatch]
#: The lowest bit of a hash tells that its document is known to repeat it.
_KNOWN = np.uint64(1)


def _sightings(hashes: np.ndarray, ids: np.ndarray, both: bool) -> pa.RecordBatch:
    """Each hash of a batch with its smallest document id, and marked with every other one.

    ``both``: a document that shares a hash with a later one counts as repeating it, too.
    """
    hashes = hashes & ~_KNOWN
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])][: len(hashes)]
    hashes, ids = hashes[new], ids[new]
    starts, sizes = group_bounds(hashes)
    first = np.zeros(len(hashes), bool)
    first[starts] = True
    known = np.repeat(sizes > 1, sizes) if both else ~first
    hashes = np.concatenate([hashes[first], hashes[known] | _KNOWN])
    return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(np.concatenate([ids[first], ids[known]]))], ["hash", "doc_id"])


def _repeated(sightings: DataFrame, both: bool) -> DataFrame:
    """Per document the hashes that a document with a smaller id holds (``both``: any other document)."""

    def run(batches: Batches) -> Batches:
        for table in whole_groups(batches, "hash"):
            hashes, ids = column(table, "hash").to_numpy(), column(table, "doc_id").to_numpy()
            starts, sizes = group_bounds(hashes)
            known = hashes.view(np.uint64) & _KNOWN == _KNOWN
            hit = known | (np.repeat(sizes > 1, sizes) if both else ids > np.repeat(ids[starts], sizes))
            hashes = (hashes[hit].view(np.uint64) & ~_KNOWN).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(ids[hit])], ["hash", "doc_id"])

    known = F.col("hash").bitwiseAND(1) == 1
    dealt = sightings.repartition(F.when(known, F.xxhash64("hash", "doc_id")).otherwise(F.col("hash")))
    found = dealt.sortWithinPartitions("hash", "doc_id").mapInArrow(run, "hash long, doc_id long")
    return found.groupBy("doc_id").agg(F.collect_list("hash").alias("repeated"))


def _listed(part: pa.RecordBatch, hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each hash of a text is among those listed in ``repeated`` for it."""
    lists = part.column("repeated").fill_null([])
    own = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    listed = lists.flatten().to_numpy().view(np.uint64)
    salt = w.mix(np.arange(1, len(lists) + 1, dtype=np.uint64))
    return np.isin((hashes & ~_KNOWN) + salt[text], listed + salt[own])


def _anchors(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors only say where to look, so 48 bits of their hashes are enough: a false match costs a comparison."""
    hashes, at, text = w.windows(words, offsets, ANCHOR)
    chosen = np.isin((at - offsets[text]) % PERIOD, COVER)
    return hashes[chosen] >> np.uint64(16), at[chosen], text[chosen]


def _anchor_sightings(batches: Batches) -> Batches:
    for part in (part for batch in batches for part in w.slices(batch, "text", BATCH)):
        hashes, _, text = _anchors(*w.hashed_words(part.column("text"), w.SPACED))
        yield _sightings(hashes, part.column("doc_id").to_numpy()[text], both=True)


def _window_sightings(batches: Batches) -> Batches:
    """The windows around shared anchors."""
    for part in (part for batch in batches for part in w.slices(batch, "text", BATCH)):
        words, offsets = w.hashed_words(part.column("text"), w.SPACED)
        hashes, at, text = _anchors(words, offsets)
        shared = _listed(part, hashes, text)
        begin = np.maximum(at[shared] - PERIOD + 1, offsets[text[shared]])
        near = w.covered(len(words), begin, at[shared] - begin + 1)
        hashes, at, text = w.windows(words, offsets, WINDOW)
        near = near[at]
        yield _sightings(hashes[near], part.column("doc_id").to_numpy()[text[near]], both=False)


def _digest(text: str | None, gone: np.ndarray) -> str:
    return hashlib.sha256(w.kept_words(text, gone)).hexdigest()


def _text(text: str | None, gone: np.ndarray) -> str | None:
    """The text without the passages that are gone; what stands around them stays as it is, line breaks included."""
    if not gone.any():
        return text
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends = w.word_edges(data, np.array([0, len(data)]), w.SPACED)
    edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
    cuts = np.stack([starts[edges[::2]], ends[edges[1::2] - 1]], 1).ravel()
    return b"".join(x.tobytes() for x in np.split(data, cuts)[::2]).decode()


def _without_repeats(write: Callable[[str | None, np.ndarray], str | None]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for part in (part for batch in batches for part in w.slices(batch, "text", BATCH)):
            words, offsets = w.hashed_words(part.column("text"), w.SPACED)
            hashes, at, text = w.windows(words, offsets, WINDOW)
            gone = w.covered(len(words), at[_listed(part, hashes, text)], WINDOW)
            removed = np.r_[0, np.cumsum(gone)][offsets]
            kept = []
            for i, value in enumerate(part.column("text")):
                kept.append(write(value.as_py(), gone[offsets[i] : offsets[i + 1]]))
            out = {
                "doc_id": part.column("doc_id"),
                "n_words": pa.array(np.diff(offsets)),
                "n_removed": pa.array(np.diff(removed)),
                "kept": pa.array(kept, pa.string()),
            }
            if "carried" in part.schema.names:
                out["carried"] = part.column("carried")
            yield pa.RecordBatch.from_pydict(out)

    return run


def remove_repeats(docs: DataFrame, digest: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each document without the passages that an earlier document holds as well.

    A word goes if one of the 13-word windows over it also starts in a document
    with a smaller id; windows are judged on the texts as given. Words are
    whatever white space separates. Needs ``doc_id`` and ``text``; rows without
    an id are left out. Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept``
    and ``carried``, a struct of the columns named in
    ``carry``. Other columns are ignored. ``kept`` is the text without the words that go
    and the white space between them; with ``digest`` it is the SHA-256 of the words
    left, joined by single spaces. Rows that repeat an id do not
    count as earlier than each other.
    """
    carried = F.struct(F.lit(True).alias("_"), *carry).alias("carried")
    docs = docs.select("doc_id", "text", *[carried] * bool(carry)).where("doc_id is not null")
    anchors = _repeated(docs.mapInArrow(_anchor_sightings, "hash long, doc_id long"), both=True)
    windows = docs.join(anchors, "doc_id", "left").mapInArrow(_window_sightings, "hash long, doc_id long")
    schema = "doc_id long, n_words long, n_removed long, kept string"
    if carry:
        schema += f", carried {docs.schema['carried'].dataType.simpleString()}"
    return docs.join(_repeated(windows, both=False), "doc_id", "left").mapInArrow(
        _without_repeats(_digest if digest else _text), schema
    )


def repeated_passages(spark, data_dir: str) -> DataFrame:
    """Words that each document repeats from earlier ones, with a digest of what is left."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeats(docs, digest=True).withColumnRenamed("kept", "kept_sha256")
