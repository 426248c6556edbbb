"""Language of whole texts: known words first, then ever shorter character n-grams.

Each word adds its log frequency in every language. A word that the model has
not seen is scored by its longest n-grams of which any is known, four characters
first, then three, two and one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm import words as w
from pitwall.sources.sinks import materialized
from pitwall.sources.tables import read_table

#: Documents of each language that the model is fitted on at most, chosen by a hash of their ids.
FIT_ROWS = 5_000
#: Most frequent words, and n-grams of each length, that the model keeps for each language.
WORDS, GRAMS = 50_000, 20_000
GRAM_LENGTHS = (4, 3, 2, 1)
#: Of a text without a letter.
UNDETERMINED = "und"


class Table(NamedTuple):
    keys: np.ndarray  # sorted hashes
    scores: np.ndarray  # log frequency of each in each language

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each hash, and whether it is known."""
        if not len(self.keys):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return at, self.keys[at] == hashes


class LanguageModel(NamedTuple):
    languages: list[str]
    tables: dict[int, Table]  # by length of n-gram; 0: whole words


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, first byte and end of each word, its hash, and the offsets of the texts among the words."""
    data, offsets = w.text_bytes(texts)
    starts, ends = w.word_edges(data, offsets, _CODES)
    return data, starts, ends, w.word_hashes(data, starts, ends, _CODES), np.searchsorted(starts, offsets)


#: Words are runs of letters and characters beyond ASCII.
_CODES = w.byte_codes(bytes(b for b in range(128) if not chr(b).isalpha()), lower=True)


def _grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all character n-grams of the given words, a space on either side included, and the word of each."""
    size = ends - starts + 2
    spaced = np.full(int(size.sum()), 32, np.uint8)
    begin = np.cumsum(size) - size
    spaced[w.ranges(begin + 1, ends - starts)] = data[w.ranges(starts, ends - starts)]
    points = np.frombuffer(spaced.tobytes().decode(errors="replace").lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.cumsum(points == 32) - 1 >> 1
    hashes = w.sequence_hashes(w.mix(points), length)
    whole = word[: len(hashes)] == word[length - 1 :] if len(hashes) else np.zeros(0, bool)
    return hashes[whole], word[: len(hashes)][whole]


def _counts(languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in w.slices(batch, "text")):
            data, starts, ends, hashes, offsets = _words(part.column("text"))
            place = {language: i for i, language in enumerate(languages)}
            own = np.array([place[x] for x in part.column("lang").to_pylist()], np.int64)[w.owners(offsets)]
            for i in np.unique(own):
                mine = np.flatnonzero(own == i)
                words, first, uses = np.unique(hashes[mine], return_index=True, return_counts=True)
                first = mine[first]
                found = [(0, words, np.arange(len(words)))]
                found += [(length, *_grams(data, starts[first], ends[first], length)) for length in GRAM_LENGTHS]
                for length, keys, word in found:
                    keys, at = np.unique(keys, return_inverse=True)
                    n = np.bincount(at, uses[word], len(keys)).astype(np.int64)
                    columns = (np.full(len(keys), length), keys.view(np.int64), np.full(len(keys), i), n)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["length", "key", "language", "n"])

    return run


def fit_language(docs: DataFrame, rows: int = FIT_ROWS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``rows`` documents of each language, all where it has fewer.

    Rows without an id, a text or a language are left out; rows that repeat an id are drawn together. A
    rare language keeps its own words and n-grams, however frequent those of others are.
    """
    docs = docs.where("doc_id is not null and lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = docs.groupBy("lang").agg(F.count("*").alias("size"))  # one row a language
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
    docs = docs.join(F.broadcast(sizes), "lang").where(place * F.col("size") < rows)
    languages = sorted(r.lang for r in docs.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], {})
    counts = docs.mapInArrow(_counts(languages), "length long, key long, language long, n long")
    counts = materialized(counts.groupBy("length", "key", "language").agg(F.sum("n").alias("n")), "language")
    rank = F.row_number().over(Window.partitionBy("length", "language").orderBy(F.desc("n"), "key"))
    frequent = F.col("rank") <= F.when(F.col("length") == 0, WORDS).otherwise(GRAMS)
    kept = counts.withColumn("rank", rank).where(frequent).select("length", "key").distinct()
    totals = np.zeros((max(GRAM_LENGTHS) + 1, len(languages)))
    for r in counts.groupBy("length", "language").agg(F.sum("n").alias("n")).collect():
        totals[r.length, r.language] = r.n
    found = counts.join(kept, ["length", "key"]).toArrow()  # bounded by the words and n-grams that each language keeps
    lengths, keys, own, n = (found.column(c).to_numpy() for c in ("length", "key", "language", "n"))
    tables = {}
    for length in (0, *GRAM_LENGTHS):
        mine = lengths == length
        known, at = np.unique(keys[mine].view(np.uint64), return_inverse=True)
        share = np.zeros((len(known), len(languages)))
        share[at, own[mine]] = n[mine] / totals[length, own[mine]]
        tables[length] = Table(known, np.log(share + 0.5 / max(totals[length].max(), 1)))  # unseen is as unlikely in a rare language as in a large one
    return LanguageModel(languages, tables)


def word_scores(model: LanguageModel, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Log frequency of each word in each language, by n-grams where the word is unknown; 0 where nothing is known."""
    at, known = model.tables[0].find(hashes)
    out = np.zeros((len(hashes), len(model.languages)))
    out[known] = model.tables[0].scores[at[known]]
    rest = np.flatnonzero(~known)
    for length in GRAM_LENGTHS:
        if not len(rest):
            break
        grams, word = _grams(data, starts[rest], ends[rest], length)
        at, known = model.tables[length].find(grams)
        number = np.bincount(word[known], minlength=len(rest))
        for i in range(len(model.languages)):
            sums = np.bincount(word[known], model.tables[length].scores[at[known], i], len(rest))
            out[rest, i] = sums / np.maximum(number, 1)
        rest = rest[number == 0]
    return out


def language_of(text: str, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score``, the probability of that language by the model.

    A null text, and one without any letter, is ``und`` with score 0.
    """

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        for part in w.slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            data, starts, ends, hashes, offsets = _words(part.column("text"))
            _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
            each = word_scores(model, data, starts[first], ends[first], hashes[first])
            own = w.owners(offsets)
            total = np.stack([np.bincount(own, each[same, i], part.num_rows) for i in range(len(model.languages))], 1)
            odds = np.exp(total - total.max(1, keepdims=True))
            langs.append(total.argmax(1))
            scores.append(odds.max(1) / odds.sum(1))
        names = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(langs)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(scores))], ["lang", "score"])

    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return none
    return F.when(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(none)


def held_out() -> Column:
    """A quarter of all documents, by id, that the model never learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out for testing."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", held_out().alias("held_out"), language_of("text", fit_language(docs.where(~held_out()))).alias("x"))
    return found.select("doc_id", "held_out", F.col("x.lang").alias("lang_pred"), F.col("x.score").alias("score"))
