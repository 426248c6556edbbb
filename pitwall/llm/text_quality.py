"""Text quality: an additive model over simple measures of whole texts, learnt from labelled documents."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm import words as w
from pitwall.llm.additive_model import AdditiveModel, fit
from pitwall.sources.tables import read_table

#: Labelled documents that the model is fitted on at most, chosen by a hash of their ids.
FIT_ROWS = 20_000
#: A document with a lower score is rejected.
THRESHOLD = 0.3

MEASURES = (
    "log_words",
    "word_length",
    "upper_share",
    "digit_share",
    "symbol_share",
    "stop_share",
    "line_share",
    "distinct_share",
    "repeat_share",
    "lone_symbol_share",
    "long_word_share",
    "symbol_end_share",
)


def measures(texts: pa.Array) -> np.ndarray:
    """One row of MEASURES for each text; all 0 for a text without words."""
    data, offsets = w.text_bytes(texts)
    starts, ends = w.word_edges(data, offsets, w.SPACED)
    hashes = w.word_hashes(data, starts, ends, w.SPACED_LOWER)
    first = np.searchsorted(starts, offsets)
    text = w.owners(first)

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags)][bounds])

    symbol = np.zeros(256, bool)
    symbol[33:127] = [not chr(b).isalnum() and chr(b) not in ".,'-" for b in range(33, 127)]
    upper, digit, stop = (np.isin(np.arange(256), list(x)) for x in (range(65, 91), range(48, 58), b".,"))
    n_words, n_bytes = np.maximum(np.diff(first), 1), np.maximum(np.diff(offsets), 1)
    order = np.lexsort((hashes, text))
    new = np.r_[True, (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])][: len(order)]
    again = np.r_[False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])][: len(hashes)]
    length = ends - starts
    out = np.stack(
        [
            np.log2(n_words),
            per_text(length, first) / n_words,
            per_text(upper[data], offsets) / n_bytes,
            per_text(digit[data], offsets) / n_bytes,
            per_text(symbol[data], offsets) / n_bytes,
            per_text(stop[data], offsets) / n_words,
            per_text(data == 10, offsets) / n_words,
            np.bincount(text[order][new], minlength=len(texts)) / n_words,
            per_text(again, first) / n_words,
            per_text((length == 1) & symbol[data[starts]], first) / n_words,
            per_text(length > 14, first) / n_words,
            per_text(symbol[data[ends - 1]], first) / n_words,
        ],
        1,
    )
    out[np.diff(first) == 0] = 0
    return out


def _in_parts(texts: pa.Array, function: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    return np.concatenate([function(part.column("text")) for part in w.slices(batch, "text")])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> AdditiveModel:
    """Learn ``quality`` (0 or 1) from the texts of at most ``rows`` labelled documents.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality``. Rows with a null in these, except for the text, are left out.
    """
    labels = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array(list(_in_parts(texts, measures)), pa.list_(pa.float64()))

    # at most ``rows`` ids and labels are broadcast
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = found.select("doc_id", "quality", measured("text").alias("x")).toArrow().sort_by([("doc_id", "ascending")])
    x = found.column("x").combine_chunks().flatten().to_numpy().reshape(-1, len(MEASURES))
    return fit(x, found.column("quality").to_numpy())


def quality_score(text: str | Column, model: AdditiveModel) -> Column:
    """The probability, 0 to 1, that a text is of good quality; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_in_parts(texts, lambda part: model.score(measures(part))))

    return score(text)


def held_out() -> Column:
    """A fifth of all documents, by id, that the model never learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document; a fifth of the labels is held out for testing."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
