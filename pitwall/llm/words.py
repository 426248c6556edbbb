"""Words of whole Arrow text columns as NumPy arrays: one 64-bit hash per word, no Python loop per word.

The operators that compare word sequences run inside Arrow batches. A text
becomes the run of its word hashes, and sequences of words become hashes of
those. Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa

_ODD = np.uint64(0x9E3779B97F4A7C15)
_PIECE = 1 << 19  # bytes hashed at once; a long text is cut between words


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(separators: bytes, lower: bool) -> np.ndarray:
    """A random code per byte value, 0 for separators; A-Z share the codes of a-z if ``lower``."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _ODD) | np.uint64(1)
    if lower:
        codes[65:91] = codes[97:123]
    codes[np.frombuffer(separators, np.uint8)] = 0
    return codes


#: Words are runs of anything but ASCII white space.
SPACED = byte_codes(b" \t\n\v\f\r", lower=False)
#: The same with A-Z read as a-z.
SPACED_LOWER = byte_codes(b" \t\n\v\f\r", lower=True)
#: Words are runs of digits, letters and everything beyond ASCII; A-Z read as a-z.
ALPHANUMERIC_LOWER = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    return tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, x, np.uint64))]) for x in (_ODD, inverse))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 offsets between them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_edges(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; no word runs from one text into the next."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = codes[data] != 0
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return starts, ends


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, equal for equal words."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _PIECE, "right")))
        at, end = starts[i], ends[j - 1]
        power, inverse = _powers(max(_PIECE, 1 << int(end - at).bit_length()))
        sums = np.zeros(end - at + 1, np.uint64)
        np.cumsum(codes[data[at:end]] * power[: end - at], out=sums[1:])
        out[i:j] = mix((sums[ends[i:j] - at] - sums[starts[i:j] - at]) * inverse[starts[i:j] - at])
        i = j
    return out


def hashed_words(texts: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 offsets of the texts among them."""
    data, offsets = text_bytes(texts)
    starts, ends = word_edges(data, offsets, codes)
    return word_hashes(data, starts, ends, codes), np.searchsorted(starts, offsets)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words, by its first word; runs ignore where texts end."""
    n = max(0, len(words) - length + 1)
    out = np.full(n, np.uint64(length))
    for i in range(length):
        out = out * _ODD + words[i : i + n]
    return mix(out)


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each word the index of its text."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def windows(words: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and text of every run of ``length`` words within one text."""
    hashes, text = sequence_hashes(words, length), owners(offsets)
    at = np.flatnonzero(text[: len(hashes)] == text[length - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    return hashes[at], at, text[at]


def covered(n: int, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Whether each of ``n`` words lies in a run that begins at one of ``starts``."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + length, -1)
    return np.cumsum(edge[:-1]) > 0


def kept_words(text: str | None, gone: np.ndarray) -> bytes:
    """The words of a text between white space that are not gone, joined by single spaces."""
    found = (text or "").encode().split()
    return b" ".join(compress(found, ~gone) if gone.any() else found)


def slices(batch: pa.RecordBatch, column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of about ``size`` bytes of text each, at least one row, so that working arrays stay small."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``starts[i] .. starts[i] + counts[i] - 1``, end to end."""
    total = int(counts.sum())
    return np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64), counts) + np.arange(total) if total else np.zeros(0, np.int64)
