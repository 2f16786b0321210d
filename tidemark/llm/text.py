"""Words and rolling hashes of whole texts, computed on their UTF-8 bytes with NumPy.

Word separators are ASCII, so a word's bytes are found without decoding the text.
Hashes are polynomial (Rabin-Karp) modulo 2**64 with a finishing mix; equal words
and equal word sequences always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000     # texts worked on together; a longer text is worked on alone
POSITION_BITS = 28          # of a hash, replaced by the position while the lowest one is sought
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
PLAIN_WORD = np.ones(256, bool)
PLAIN_WORD[[0x20, *range(0x09, 0x0E)]] = False
#: Letters, digits and everything beyond ASCII.
LETTER_WORD = np.zeros(256, bool)
LETTER_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Words(NamedTuple):
    """Words of several texts: byte spans, hashes, and each text's first word (plus the end)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts (null: empty) into runs of about ``limit`` bytes.

    Yields the first and last+1 index, the bytes, and where each text starts in them.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        have = _powers[base] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return have


def span_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """The hash of each span ``codes[start:end]``."""
    up, down = _power_tables(base, len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def byte_codes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    return (_CODES[LOWER] if lower else _CODES)[data]


def find_words(data: np.ndarray, offsets: np.ndarray, word: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of ``word`` bytes within each text; ``lower`` ignores the case of A-Z."""
    inside = word[data]
    edge = np.zeros(len(data) + 1, bool)       # no word runs on from one text into the next
    edge[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = span_hashes(byte_codes(data, lower), start, end, BYTE_BASE)
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def window_hashes(codes: np.ndarray, size: int, base: int = WORD_BASE) -> np.ndarray:
    """The hash of every run of ``size`` codes, in order."""
    n = max(0, len(codes) - size + 1)
    up, down = _power_tables(base, len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return mix((sums[size:] - sums[:n]) * down[:n] + np.uint64(size)) if n else sums[:0]


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Where windows of ``size`` items start that lie within one text; ``first`` bounds the texts."""
    ok = np.zeros(first[-1] + 1, np.int32)
    long = np.diff(first) >= size
    np.add.at(ok, first[:-1][long], 1)
    np.add.at(ok, first[1:][long] - size + 1, -1)
    return np.flatnonzero(np.cumsum(ok[:-1]))


def lowest_in_window(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` hashes, the position of its lowest one (the first, on ties).

    The choice depends on the run's content alone, so equal runs choose alike.
    """
    low = np.uint64((1 << max(POSITION_BITS, len(hashes).bit_length())) - 1)
    best, span = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
    while span < width:
        step = min(span, width - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    return (best & low).astype(np.int64)


def order_within(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The order by owner (a small number), then by hash."""
    bits = np.uint64(max(1, int(owner.max(initial=0)).bit_length()))
    packed = (owner.astype(np.uint64) << (np.uint64(64) - bits)) | (hashes >> bits)     # one number sorts faster than two
    order = np.argsort(packed)
    packed, sorted_hashes = packed[order], hashes[order]
    if ((packed[1:] == packed[:-1]) & (sorted_hashes[1:] != sorted_hashes[:-1])).any():
        return np.lexsort((hashes, owner))
    return order


def gram_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams, sorted, and their texts; a shorter text is one n-gram."""
    text_of, counts = words.text_of(), np.diff(words.first)
    at = window_starts(words.first, size)
    short = np.flatnonzero((counts > 0) & (counts < size))
    grams = np.concatenate([window_hashes(words.hash, size)[at],
                            span_hashes(words.hash, words.first[short], words.first[short + 1], WORD_BASE)])
    text = np.concatenate([text_of[at], short])
    order = order_within(text, grams)
    grams, text = grams[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], text[new]


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any of the spans."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    return np.cumsum(depth[:-1]) > 0


def runs(mask: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true positions within each text: text, start and end, counted in the text."""
    edge = np.zeros(len(mask) + 1, bool)
    edge[first] = True
    starts, ends = mask.copy(), mask.copy()
    starts[1:] &= ~mask[:-1] | edge[1:-1]
    ends[:-1] &= ~mask[1:] | edge[1:-1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    text = np.searchsorted(first, start, side="right") - 1
    return text, start - first[text], end - first[text]


def list_column(owner: np.ndarray, values: pa.Array, n: int) -> pa.ListArray:
    """A list per text from values sorted by their text's index."""
    ends = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), values)
