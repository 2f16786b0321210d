import math
import os
import re
from collections import Counter

from tests.conftest import data_dir
from tidemark.llm.search import benchmark_search, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_search(documents, items, best=10):
    """Score every document for every item; {item_id: [(doc_id, score), ...]}."""
    counted = [(doc_id, Counter(found), len(found)) for doc_id, text in documents if (found := terms(text))]
    n_docs, n_terms = len(counted), sum(n for *_, n in counted)
    held, asked = Counter(t for _, c, _ in counted for t in c), {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = {}
    for item, wanted in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in wanted if held[t]}
        scores = []
        for doc_id, counts, n in counted:
            spread = 10 + 90 * n * n_docs // n_terms
            score = sum(w * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * spread)) for t, w in weight.items() if t in counts)
            scores += [(-score, doc_id)] if score else []
        if scores:
            out[item] = [(doc_id, -score) for score, doc_id in sorted(scores)[:best]]
    return out


def found(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (str(r.item_id), r["rank"])):
        out.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r["rank"] == len(out[r.item_id])
    return out


def test_query_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr("tidemark.llm.search.SEGMENT_BYTES", 300_000)
    monkeypatch.setattr("tidemark.llm.search.BUNDLE_ITEMS", 15)
    root = data_dir("sf0.01")
    documents, items = (spark.read.parquet(os.path.join(root, f"{t}.parquet")).select(key, "text").collect()
                        for t, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert found(benchmark_search(spark, root)) == plain_search(documents, items)


def test_odd_rows(spark):
    # Made-up texts with ties, a repeated row, texts without terms and a very long one.
    documents = [(i, f"common word{i % 7} " * (1 + i % 3)) for i in range(90)]
    documents += [(200, None), (201, ""), (202, "?! --"), (203, "Common ÜBER über 42"), (203, "Common ÜBER über 42"), (204, "rare " + "common " * 60_000)]
    items = [("a", "word3 COMMON"), ("a", "42"), ("b", None), ("c", "nowhere"), (None, "rare,common"), ("d", "common"), ("e", "über")]
    frames = (spark.createDataFrame([(*r, 0) for r in [*documents, (None, "common")]], "doc_id long, text string, term int"),
              spark.createDataFrame([(*r, 0) for r in items], "item_id string, text string, segment int"))
    want = plain_search(documents, items)
    assert found(search(*frames)) == want and [i for i, _ in want["a"][:2]] == [203, 203]
    assert search(frames[0].limit(0), frames[1]).count() == 0 and search(frames[0], frames[1].limit(0)).count() == 0
