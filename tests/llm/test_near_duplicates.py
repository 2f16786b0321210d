import os
import re

from tests.conftest import data_dir
from tidemark.llm.near_duplicates import connected, near_duplicate_documents, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def grams(text):
    words = WORD.findall(text or "")
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def plain_classes(texts):
    """Compare all pairs: links per document and the lowest connected id."""
    sets = {}
    for doc_id, text in sorted(texts):
        sets.setdefault(grams(text), []).append(doc_id)
    keys = list(sets)
    linked = {k: [o for o in keys if o is not k and o and k and len(k & o) >= 0.8 * len(k | o)] for k in keys}
    out = {}
    for key in keys:
        group, todo = {key}, [key]
        while todo:
            for other in linked[todo.pop()]:
                if other not in group:
                    group.add(other)
                    todo.append(other)
        for doc_id in sets[key]:
            out[doc_id] = (min(sets[k][0] for k in group), len(linked[key]), len(sets[key]))
    return out


def test_query_equals_all_pairs(spark):
    root = data_dir("sf0.01")
    texts = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text").collect()
    want = plain_classes(texts)
    got = {r.doc_id: (r.class_id, r.n_links, r.n_copies) for r in near_duplicate_documents(spark, root).collect()}
    assert got == want and any(n for _, n, _ in got.values())


def test_large_group_is_split_into_blocks(spark, monkeypatch):
    # Made-up texts: one hundred words, each copy with another word replaced.
    monkeypatch.setattr("tidemark.llm.near_duplicates.BLOCK_TEXTS", 7)
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1:]), "x") for i in range(40)]
    rows += [(50, None, "x"), (51, "", "x"), (52, "short text", "x"), (53, "short text", "x"), (None, "short text", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, nodes string")
    want = plain_classes([(i, t) for i, t, _ in rows if i is not None])
    got = {r.doc_id: (r.class_id, r.n_links, r.n_copies) for r in near_duplicates(documents).collect()}
    assert got == want and got[51] == (50, 0, 2) and got[53] == (52, 0, 2)
    assert near_duplicates(documents.limit(0)).count() == 0


def test_long_chains_are_connected(spark):
    chain = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(101, 100), (102, 100)], "doc_id long, peer long")
    got = {r.doc_id: r.peer for r in connected(chain).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100, 102: 100}
