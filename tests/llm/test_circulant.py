import os
import re

import numpy as np

from tests.conftest import data_dir
from tidemark.llm.circulant import near_copies, near_copy_documents, signature

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return frozenset(tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def plain_components(rows):
    """{doc_id: (n_shingles, component_id)} by comparing all pairs of different sets."""
    sets = {}
    for doc_id, text in sorted(rows):
        sets.setdefault(shingles(text), []).append(doc_id)
    keys, out = [k for k in sets if k], {i: (0, i) for i in sets.get(frozenset(), [])}
    linked = {k: [o for o in keys if 100 * len(k & o) >= 85 * len(k | o)] for k in keys}
    for key in keys:
        group, todo = {key}, [key]
        while todo:
            for other in linked[todo.pop()]:
                if other not in group:
                    group.add(other)
                    todo.append(other)
        out |= {i: (len(key), min(sets[k][0] for k in group)) for i in sets[key]}
    return out


def found(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


def test_query_equals_all_pairs(spark):
    root = data_dir("sf0.01")
    rows = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text").collect()
    got = near_copy_documents(spark, root)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert found(got) == plain_components(rows)


def test_groups_that_their_lowest_member_does_not_hold_together(spark, monkeypatch):
    # Made-up texts: each copy differs from the base by two words, so copies are less alike than the base and a copy.
    monkeypatch.setattr("tidemark.llm.circulant.BLOCK_SETS", 7)
    base = [f"W{i}" for i in range(90)]
    rows = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1:i + 40] + [f"x{i}"] + base[i + 41:])) for i in range(40)]
    rows += [(60, " ".join(base).lower()), (50, None), (51, ""), (52, "Short text"), (53, "short  text"), (53, "short  text"), (54, " \t\n"), (55, "long " * 90_000)]
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in [*rows, (None, "short text")]], "doc_id long, text string, node string, band int")
    want = plain_components(rows)
    assert found(near_copies(documents)) == want and want[53] == (1, 52) and want[60][1] == 0
    assert near_copies(documents).count() == len(rows)
    assert near_copies(documents.limit(0)).count() == 0


def test_share_of_equal_coordinates_is_the_similarity():
    values = np.random.default_rng(5).integers(0, 2**63, 3000, dtype=np.uint64) * np.uint64(2)
    one, other = signature(np.concatenate([values[:2000], values[1000:]]), np.array([0, 2000]))
    assert abs((one == other).mean() - 1 / 3) < 0.2
