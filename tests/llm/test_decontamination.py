import hashlib
import os
import re

from tests.conftest import data_dir
from tidemark.llm.decontamination import benchmark_overlaps, find_overlaps

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_overlaps(documents, items, size):
    """Compare every window of every document with every window of every item."""
    windows = {}
    for item, text in items:
        words = WORD.findall(lower(text))
        n = min(size, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(str(item))
    lengths, out = {len(w) for w in windows}, {}
    for doc_id, text in documents:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if (w := tuple(words[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[w]
        out[doc_id] = (len(words), len(hit), sorted(found))
    return out


def test_query_equals_plain_comparison(spark):
    root = data_dir("sf0.01")
    documents = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text").collect()
    items = spark.read.parquet(os.path.join(root, "benchmark.parquet")).select("item_id", "text").collect()
    want = plain_overlaps(documents, items, 10)
    got = benchmark_overlaps(spark, root).collect()
    assert len(got) == len(want) and any(r.contaminated for r in got)
    for r in got:
        words, hit, found = want[r.doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (words, hit, len(found), hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()


def test_short_items_nulls_and_further_columns(spark):
    items = spark.createDataFrame([(1, "one two three four five"), (2, "Solo"), (3, None), (4, "two three"),
                                   (4, "two three"), (5, "")], "item_id long, text string")
    documents = spark.createDataFrame(
        [(1, "ONE, two-three four. five six", 9), (1, "a solo b", 9), (2, None, 9), (3, "", 9),
         (None, "two\nthree two three", None)], "doc_id long, text string, spans int")
    got = [(r.document.doc_id, r.n_words, [(s.start, s.end) for s in r.spans], r["items"])
           for r in find_overlaps(documents, items, 4).collect()]
    assert sorted(got, key=str) == sorted([
        (1, 6, [(0, 5)], ["1", "4"]), (1, 3, [(1, 2)], ["2"]), (2, 0, [], []), (3, 0, [], []),
        (None, 4, [(0, 4)], ["4"])], key=str)
    nothing = find_overlaps(documents, items.limit(0), 4)
    assert [r["items"] for r in nothing.collect()] == [[]] * 5
    assert find_overlaps(documents.limit(0), items, 4).count() == 0


def test_several_passes_find_the_same(spark, monkeypatch):
    root = data_dir("sf0.001")
    documents, items = (spark.read.parquet(os.path.join(root, f"{name}.parquet")) for name in ("documents", "benchmark"))
    found = lambda: sorted((r.document.doc_id, r.spans, r["items"]) for r in find_overlaps(documents, items).collect())
    once = found()
    monkeypatch.setattr("tidemark.llm.decontamination.BLOCK_WINDOWS", 400)
    assert found() == once and any(names for _, _, names in once)
