import re
from collections import Counter

from pyspark.sql import functions as F

from tidemark.llm.fingerprints import as_text, likeness, with_signature

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_similarity(one, other):
    """Sum of the lower word counts over the sum of the higher ones."""
    a, b = Counter(WORD.findall(one)), Counter(WORD.findall(other))
    return (a & b).total() / (a | b).total()


def pairs_of(spark, pairs):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "id int, a string, b string")
    rows = with_signature(with_signature(rows, "a", "own"), "b", "other")
    return rows.select("id", as_text("own").alias("own"), as_text("other").alias("other"),
                       likeness("own", "other").alias("likeness")).orderBy("id").collect()


def test_likeness_estimates_the_weighted_similarity(spark):
    # Made-up texts: words occur up to four times, and a growing share of them is replaced.
    pairs = []
    for i in range(200):
        words = [f"w{i}x{j}" for j in range(300) for _ in range(1 + j % 4)]
        gone = i % 10 * 30
        pairs.append((" ".join(words), " ".join(f"new{w}" if int(w.split("x")[1]) < gone else w for w in words)))
    errors = [r.likeness - plain_similarity(*pairs[r.id]) for r in pairs_of(spark, pairs)]
    assert abs(sum(errors) / len(errors)) < 0.03
    assert max(map(abs, errors)) < 0.3


def test_word_counts_matter(spark):
    # Made-up texts: the same words, but half of them occur eight times as often.
    pairs = [(" ".join(f"w{i}x{j}" for j in range(300)),
              " ".join(f"w{i}x{j}" for j in range(300) for _ in range(8 if j % 2 else 1))) for i in range(50)]
    mean = sum(r.likeness for r in pairs_of(spark, pairs)) / len(pairs)
    assert abs(mean - plain_similarity(*pairs[0])) < 0.1


def test_equal_empty_and_different_texts(spark):
    got = pairs_of(spark, [("b a  a\tc", "a c\na b"), (None, ""), ("a b c", "x y z"), ("", "a")])
    assert [r.likeness for r in got] == [1.0, 1.0, 0.0, 0.0]
    assert got[0].own == got[0].other and got[1].own == got[1].other
    empty = spark.createDataFrame([], "text string, n int")
    assert with_signature(empty, "text", "own").filter(F.size("own") > 0).count() == 0
