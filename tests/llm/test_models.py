import os

import numpy as np

from tests.conftest import data_dir
from tidemark.llm.language_model import _deal, document_scores, fit_language_model
from tidemark.llm.recurrent import HIDDEN, Network, step, train
from tidemark.llm.toxicity import fit_toxicity, toxicity_scores


def test_gradients_equal_differences():
    network = Network(*[x.astype(np.float64) for x in Network.new(2, 3)])
    rng = np.random.default_rng(0)
    before, after, h = rng.integers(0, 131, (4, 5)), rng.integers(0, 131, (4, 5)), rng.standard_normal((5, HIDDEN))
    weights, slope = network.flat(), network.window_gradients(before, after, h, 130)[0].flat()
    for i in rng.choice(np.flatnonzero(slope), 30):
        step = np.zeros_like(weights)
        step[i] = 1e-5
        up, down = (network.filled(weights + s).window_gradients(before, after, h, 130)[2] for s in (step, -step))
        assert abs((up - down) / 2e-5 - slope[i]) < 1e-6 + 1e-4 * abs(slope[i])


def test_each_gate_is_worked_on_in_one_piece_of_memory():
    inputs, state = Network.new(2, 3).gates()
    after, *gates = step(inputs.take([5, 130, 5, 7], axis=1), state, np.zeros((4, HIDDEN), np.float32))
    assert all(x.flags.c_contiguous and x.shape == after.shape for x in gates) and (after[0] == after[2]).all()


def test_held_out_texts_are_likelier_than_under_word_counts(spark):
    rows = document_scores(spark, data_dir("sf0.01")).toPandas()
    held_out = rows[rows.held_out]
    assert len(rows) == 1000 and held_out.score.sum() > 0.95 * held_out.base_score.sum()


def test_copies_of_a_text_spread_over_replicas(spark):
    copies = spark.range(20_000).selectExpr("'the same text' AS text")
    dealt = [r["count"] for r in _deal(copies, 6).groupBy("replica").count().collect()]
    assert len(dealt) == 6 and sum(dealt) == 20_000 and all(2_667 < n < 4_000 for n in dealt)


def test_every_word_of_a_long_stream_is_learned_from():
    network, stream = Network.new(2, 3), np.full(60_001, 130)
    stream[::7], stream[-3] = 5, 77             # 77 stands only near the end
    learned = train(network, stream, 130, 1_000)
    assert (learned.inputs[77] != network.inputs[77]).any() and np.isfinite(learned.flat()).all()
    assert (learned.inputs[78] == network.inputs[78]).all()


def test_toxic_texts_score_higher(spark):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    rows = toxicity_scores(spark, root).join(labels, "doc_id").filter("held_out").toPandas()
    assert (rows.predicted == rows.toxic).mean() > 0.97 and rows.predicted[rows.toxic == 1].mean() > 0.8


def test_models_of_nothing(spark):
    documents = spark.createDataFrame([(1, None, 1), (2, "", 2)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (7, 0), (2, None)], "doc_id long, toxic int")
    assert {r.score for r in fit_toxicity(documents, labels).score(documents).collect()} == {1.0}
    assert {r.score for r in fit_toxicity(documents, labels.limit(0)).score(documents).collect()} == {0.0}
    scores = fit_language_model(documents.limit(0)).score(documents).collect()
    assert [(r.n_tokens, r.n_known) for r in scores] == [(1, 0), (1, 0)]
