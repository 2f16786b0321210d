import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.packing import Schedule, pack


def test_windows_are_gapless_and_follow_the_mixture(spark):
    # Made-up texts of three sources, one of them rare, with nulls and a repeated row.
    rows = [(i, f"word{i} " * (i % 40), "ab"[i % 4 == 0]) for i in range(200)] + [(900, None, None), (901, "", "c"), (901, "", "c")]
    pieces = pack(spark.createDataFrame(rows, "doc_id long, text string, source string"), window=128).toPandas()
    pieces = pieces.sort_values(["sequence_id", "offset"])
    assert (pieces.offset == pieces.groupby("sequence_id").length.cumsum() - pieces.length).all()
    filled = pieces.groupby("sequence_id").length.sum()
    assert (filled.iloc[:-1] == 128).all() and list(filled.index) == list(range(len(filled)))
    for _, own in pieces[pieces.doc_id < 900].groupby("doc_id"):
        own = own.sort_values("start")
        assert (own.start == own.length.cumsum() - own.length).all() and own.length.sum() == own.doc_tokens.iloc[0]
        assert np.frombuffer(b"".join(own.ids), "<u4")[-1] == 0
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert pack(empty).count() == 0


def test_every_window_has_its_share():
    sizes = [1000, 30, 470, 7777]
    schedule = Schedule(sizes, 512)
    for queue, size in enumerate(sizes):
        served = [int(schedule.served(queue, np.int64(w))) for w in range(sum(sizes) // 512 + 2)]
        assert served[-1] == size
        assert all(abs(s - 512 * w * size / sum(sizes)) <= 1 for w, s in enumerate(served[:-1]))


@pytest.mark.parametrize("large", [0, 3000])
def test_small_sources_spread_over_the_windows(spark, large):
    # Made-up texts: 200 small sources of one to eight documents, alone or beside a large source.
    rows = [(s * 10 + i, "word " * 20, f"small{s:03}") for s in range(200) for i in range(1 + s % 8)]
    small = len(rows)
    rows += [(10_000 + i, "word " * 500, "large") for i in range(large)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    pieces = pack(documents, window=128).toPandas().sort_values(["sequence_id", "offset"])
    assert (pieces.offset == pieces.groupby("sequence_id").length.cumsum() - pieces.length).all()
    assert (pieces.groupby("sequence_id").length.sum().iloc[:-1] == 128).all()
    place = pieces[pieces.doc_id < 10_000].groupby("doc_id").sequence_id.min() / (pieces.sequence_id.max() + 1)
    assert len(place) == small and (np.abs(np.histogram(place, 4, (0, 1))[0] / small - 0.25) < 0.08).all()
    for s in range(7, 200, 8):
        own = np.sort(place[place.index // 10 == s])
        assert (np.abs(own - (np.arange(8) + 0.5) / 8) < 0.15).all()


def test_ids_equal_those_of_the_vocabulary(spark):
    # Made-up texts, some with the string of the end token.
    texts = ["", None, " ", "a<|endoftext|>b", "<|endoftext|>", "x <|endoftext|><|endoftext|> y", "<|endoftext |>",
             "Été 123,5 नमस्ते \U0001f600\u200d\n\n  it's I'LL\t", "\x00\r\n" * 50, "word " * 3000]
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    pieces = pack(documents).toPandas().sort_values(["doc_id", "start"])
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(pieces.ids[pieces.doc_id == i]), "<u4").tolist()
        assert ids == [*vocabulary.encode(text or "", add_special_tokens=False).ids, 0]
