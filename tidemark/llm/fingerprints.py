"""Fingerprints of texts by consistent weighted sampling, as column expressions.

A text is a set of words weighted by how often they occur. For each word, gamma
variates drawn from the word's hash give a sampled weight level and a rank; two texts
draw the same level where their weights are close. The words are dealt into bins, and
each bin keeps its lowest-ranked sample. The share of filled bins whose samples agree
estimates the generalised Jaccard similarity: the sum of the lower weights over the
sum of the higher ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIN_BITS = 6
SAMPLE_BITS = 18
RANK_BITS = 31
STEPS = 1 << 24         # rank steps per unit of its logarithm

#: From the word hashes ``h``, sorted: where each distinct word starts.
_STARTS = "filter(sequence(0, size(h) - 1), i -> i = 0 or h[i] != h[greatest(i - 1, 0)])"


def _uniform(bits: Column, part: int) -> Column:
    """One of three uniform variates in (0, 1) from 63 bits."""
    return (F.shiftrightunsigned(bits, 21 * part).bitwiseAND((1 << 21) - 1) + 0.5) / (1 << 21)


def _sample(word: Column, count: Column) -> Column:
    """Bin, rank and sample of a word, packed so that the order is by bin, then rank."""
    one, two = F.xxhash64(word, F.lit(1)), F.xxhash64(word, F.lit(2))
    rate = -F.log(_uniform(one, 0) * _uniform(one, 1))              # gamma(2, 1)
    scale = -F.log(_uniform(two, 0) * _uniform(two, 1))             # gamma(2, 1)
    shift = _uniform(one, 2)
    level = F.floor(F.log(count.cast("double")) / rate + shift)
    rank = F.log(scale) - rate * (level - shift) - rate
    steps = F.least(F.greatest((rank + 64) * STEPS, F.lit(0)), F.lit((1 << RANK_BITS) - 1)).cast("long")
    sample = F.xxhash64(word, level).bitwiseAND((1 << SAMPLE_BITS) - 1)
    return F.shiftleft(word.bitwiseAND((1 << BIN_BITS) - 1), RANK_BITS + SAMPLE_BITS) + F.shiftleft(steps, SAMPLE_BITS) + sample


def with_signature(texts: DataFrame, text: str, name: str) -> DataFrame:
    """Add the column ``name``: the samples of the column ``text``, one per filled bin.

    Words are separated by white space and compared exactly. A null text is empty, and
    an empty text has one empty word, so that empty texts are alike.
    """
    words = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    bin_of = lambda packed: F.shiftright(packed, RANK_BITS + SAMPLE_BITS)
    rows = texts.select(F.struct("*").alias("row"), F.sort_array(F.transform(words, lambda w: F.xxhash64(w))).alias("h"))
    rows = rows.select("row", "h", F.expr(_STARTS).alias("at"))
    rows = rows.select("row", F.sort_array(F.transform("at", lambda i, n: _sample(
        F.col("h")[i], F.coalesce(F.get("at", n + 1), F.size("h")) - i))).alias("packed"))
    lowest = F.filter("packed", lambda p, i: (i == 0) | (bin_of(p) != bin_of(F.col("packed")[F.greatest(i - 1, F.lit(0))])))
    return rows.select("row.*", F.transform(lowest, lambda p: F.shiftleft(bin_of(p), SAMPLE_BITS)
                                            + p.bitwiseAND((1 << SAMPLE_BITS) - 1)).alias(name))


def as_text(signature: str) -> Column:
    """A signature as a string of six hexadecimal digits per sample."""
    return F.array_join(F.transform(signature, lambda s: F.lpad(F.hex(s), 6, "0")), "")


def likeness(one: str, other: str) -> Column:
    """The share of bins filled by either text in which their samples agree, 0 to 1."""
    bins = lambda signature: F.transform(signature, lambda s: F.shiftright(s, SAMPLE_BITS))
    return F.size(F.array_intersect(one, other)) / F.size(F.array_union(bins(one), bins(other)))
