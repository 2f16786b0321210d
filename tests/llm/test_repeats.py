import hashlib
import os
import re

import pytest

from tests.conftest import data_dir
from tidemark.llm.repeated_passages import cut_repeated_passages, documents_without_repeats
from tidemark.llm.repeated_strings import cut_repeated_strings, documents_without_repeated_strings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_repeats(sequences, size, keep_first):
    """Which units of each sequence lie in a window that occurs (earlier or anywhere) else."""
    places = {}
    for key, units in sorted(sequences.items()):
        for i in range(len(units) - size + 1):
            places.setdefault(units[i:i + size], []).append((key, i))
    gone = {key: set() for key in sequences}
    for found in places.values():
        for key, i in (found[1:] if keep_first else found if len(found) > 1 else ()):
            gone[key].update(range(i, i + size))
    return gone


@pytest.fixture(scope="module")
def texts(spark):
    path = os.path.join(data_dir("sf0.001"), "documents.parquet")
    return {r.doc_id: r.text or "" for r in spark.read.parquet(path).select("doc_id", "text").collect()}


def test_passages_equal_plain_search(spark, texts):
    words = {k: tuple(WORD.findall(t)) for k, t in texts.items()}
    gone = plain_repeats(words, 20, keep_first=True)
    got = documents_without_repeats(spark, data_dir("sf0.001")).collect()
    assert len(got) == len(texts) and any(r.n_removed for r in got)
    for r in got:
        kept = " ".join(w for i, w in enumerate(words[r.doc_id]) if i not in gone[r.doc_id])
        assert (r.n_words, r.n_removed) == (len(words[r.doc_id]), len(gone[r.doc_id]))
        assert r.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_strings_equal_plain_search(spark, texts):
    data = {k: t.encode() for k, t in texts.items()}
    gone = plain_repeats(data, 200, keep_first=False)
    got = documents_without_repeated_strings(spark, data_dir("sf0.001")).collect()
    assert len(got) == len(texts) and any(r.n_removed for r in got)
    for r in got:
        out, raw = gone[r.doc_id], data[r.doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(raw), len(out), sum(i - 1 not in out for i in out))
        assert r.kept_sha256 == hashlib.sha256(bytes(b for i, b in enumerate(raw) if i not in out)).hexdigest()


def test_overlaps_runs_nulls_and_missing_ids(spark):
    # Made-up rows: one word over and over, a passage across documents, and rows without text or id.
    rows = [(1, "a " * 30, 1), (2, "x y z a a a", 2), (3, "x y z", 3), (4, None, 4), (5, "", 5), (None, "x y z", 6)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = {r.doc_id: (r.text, r.n_removed) for r in cut_repeated_passages(documents, 3).collect()}
    assert got == {1: ("a", 29), 2: ("x y z", 3), 3: ("", 3), 4: ("", 0), 5: ("", 0), None: ("x y z", 0)}
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in cut_repeated_strings(documents, 4).collect()}
    assert got == {1: (b"", 1), 2: (b"", 1), 3: (b"", 1), 4: (b"", 0), 5: (b"", 0), None: (b"x y z", 0)}
    assert cut_repeated_passages(documents.limit(0)).count() == 0
    assert cut_repeated_strings(documents.limit(0)).count() == 0


def test_rows_of_one_id_share_places(spark):
    # Made-up rows: a repeated id whose second text is shorter than the spans found in the first.
    documents = spark.createDataFrame([(1, "x y z x y z"), (1, "x")], "doc_id long, text string")
    assert sorted((r.text, r.n_removed) for r in cut_repeated_passages(documents, 3).collect()) == [("x", 0), ("x y z", 3)]
    assert sorted(bytes(r.kept) for r in cut_repeated_strings(documents, 4).collect()) == [b"", b" "]
