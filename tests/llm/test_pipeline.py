import os

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_the_columns_and_drop_what_they_should(spark):
    root = data_dir("sf0.01")
    documents = spark.read.parquet(os.path.join(root, "documents.parquet"))
    # Made-up texts: a document, a near copy of it, an exact copy under another id and a repeated row.
    words = [f"word{i}" for i in range(80)]
    rows = [(10**6, " ".join(words)), (10**6 + 1, " ".join([*words[:-1], "end"])), (10**6 + 2, " ".join(words)),
            (10**6 + 3, "a text of its own"), (10**6 + 3, "a text of its own"), (None, "no id")]
    made = spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    made = made.select(*[made[c].cast(documents.schema[c].dataType) for c in documents.columns])
    kept = corpus_pipeline.drop_near_duplicates(spark, made, root)
    assert kept.columns == documents.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1000000", "1000003", "None"]


def test_all_stages_run_in_turn(spark):
    pieces = corpus_pipeline.run(spark, data_dir("sf0.001")).toPandas()
    filled = pieces.groupby("sequence_id").length.sum()
    assert len(filled) and (filled.iloc[:-1] == 1024).all()
