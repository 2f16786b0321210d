"""Score texts for toxicity with boosted trees over dense features, then calibrate.

The features are densities of a lexicon learned from the labelled texts, how near its
words stand to second-person words, and rates of capitals, punctuation and obfuscated
spellings. Isotonic regression on texts that the trees have not seen turns the trees'
probability into a calibrated score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.stages import store
from tidemark.llm.text import BYTE_BASE, LETTER_WORD, LOWER, byte_codes, find_words, span_hashes, text_slices
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table, write_and_read

MAX_EXAMPLES = 20_000   # labelled texts that the model is fitted on
LEXICON_SIZE = 50
MIN_USES = 5            # different words that follow a lexicon word in toxic texts, at least
NEAR = 5                # words between a lexicon word and a second-person word, at most
YOU = ("you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine "
       "deinen ihr euch sie usted ustedes ti tus su sus vosotros").split()

#: Symbols and digits written in place of letters.
LOOKALIKES = {"0": "o", "1": "i", "!": "i", "3": "e", "4": "a", "@": "a", "5": "s", "$": "s", "7": "t"}
DISGUISE = np.zeros(256, bool)
DISGUISE[[ord(c) for c in LOOKALIKES]] = True
PLAIN = LOWER.copy()
for _symbol, _letter in LOOKALIKES.items():
    PLAIN[ord(_symbol)] = ord(_letter)


class ToxicityModel(NamedTuple):
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None        # None: the examples have one class at most
    calibration: IsotonicRegressionModel | None
    base_rate: float

    def score(self, documents: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
        """``document`` (a struct of the columns ``keep``) and ``score``, 0 to 1, for every row.

        Only ``text`` is looked at. A null text is scored as an empty one.
        """
        if self.trees is None:
            return documents.select(F.struct(*keep).alias("document"), F.lit(self.base_rate).alias("score"))
        rows = self.trees.transform(_with_features(documents, self.lexicon, keep))
        rows = self.calibration.transform(rows.select("document", vector_to_array("probability")[1].alias("raw")))
        return rows.select("document", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def _hashes(words: list[str]) -> np.ndarray:
    return np.concatenate([find_words(data, offsets, LETTER_WORD, lower=True).hash
                           for _, _, data, offsets in text_slices(pa.array(words, pa.string()))])


def _features(lexicon: dict[str, float], held: bool):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, you = _hashes(list(lexicon)), np.sort(_hashes(YOU))
        order = np.argsort(terms)
        terms, weights = terms[order], np.array(list(lexicon.values()))[order]
        kinds = np.zeros((4, 256))
        kinds[0, 0x41:0x5B] = 1                                                 # capitals
        kinds[1, [*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1                  # letters
        kinds[2, [*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = 1
        kinds[3, [0x21, 0x3F]] = 1                                              # ! and ?

        def weight(hashes):
            at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            return np.where(terms[at] == hashes, weights[at], 0.0)

        def total(values, first):
            sums = np.concatenate([[0.0], np.cumsum(values)])
            return sums[first[1:]] - sums[first[:-1]]

        for batch in batches:
            texts = batch.column(0).field("text") if held else batch.column(1)
            for first, last, data, offsets in text_slices(texts):
                words = find_words(data, offsets, LETTER_WORD, lower=True)
                weighed, n = weight(words.hash), np.maximum(1, np.diff(words.first))
                seen = np.concatenate([[0], np.cumsum(np.isin(words.hash, you))])
                text = words.text_of()
                low = np.maximum(np.arange(len(text)) - NEAR, words.first[text])
                high = np.minimum(np.arange(len(text)) + NEAR + 1, words.first[text + 1])
                addressed = (weighed > 0) & (seen[high] > seen[low])
                spelled = find_words(data, offsets, LETTER_WORD | DISGUISE)
                odd = np.concatenate([[0], np.cumsum(DISGUISE[data])])
                plain = span_hashes(byte_codes(PLAIN[data]), spelled.start, spelled.end, BYTE_BASE)
                hidden = (odd[spelled.end] > odd[spelled.start]) & (weight(plain) > 0)
                capitals, letters, marks, cries = (total(k[data], offsets) for k in kinds)
                hits, size = total(weighed > 0, words.first), np.maximum(1, np.diff(offsets))
                table = np.stack([
                    np.log1p(n), hits, hits / n, total(weighed, words.first) / n, total(weighed, words.first),
                    total(addressed, words.first) / n, capitals / np.maximum(1, letters), marks / size, cries / size,
                    total(hidden, spelled.first), total(hidden, spelled.first) / n], axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]),
                                             pa.array(table.ravel()))], ["document", "features"])
    return features


def _with_features(documents: DataFrame, lexicon: dict[str, float], keep: tuple[str, ...]) -> DataFrame:
    held = "text" in keep       # then it isn't sent a second time
    rows = documents.select(F.struct(*keep).alias("document"), *([] if held else ["text"]))
    schema = f"document {rows.schema['document'].dataType.simpleString()}, features array<double>"
    return rows.mapInArrow(_features(lexicon, held), schema).withColumn("features", array_to_vector("features"))


def _learn_lexicon(examples: DataFrame) -> dict[str, float]:
    """Words much more frequent in toxic texts than in others, with their log odds.

    A word counts once for each different word that follows it, so that copies of one
    text do not make its words look telling.
    """
    words = examples.select("label", F.split(F.lower("text"), r"[^\p{L}\p{N}]+").alias("words"))
    uses = words.select("label", F.explode(F.transform("words", lambda word, i: F.struct(
        word.alias("word"), F.get("words", i + 1).alias("next")))).alias("use")).select("label", "use.*").distinct()
    counts = uses.filter("word != ''").groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    counts = store(counts, f"{new_work_dir(examples.sparkSession, 'toxicity')}/words")
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    odds = F.log((F.col("toxic") + 0.5) / (total.toxic + 1)) - F.log((F.col("clean") + 0.5) / (total.clean + 1))
    best = (counts.filter(F.col("toxic") >= MIN_USES).select("word", odds.alias("odds"), (F.col("toxic") * odds).alias("gain"))
            .filter("odds > 1").orderBy(F.desc("gain"), "word").limit(LEXICON_SIZE).collect())
    return {r.word: r.odds for r in best} or {"": 0.0}


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 7) -> ToxicityModel:
    """Learn from ``doc_id, text`` and ``doc_id, toxic`` (1 or 0).

    At most ``max_examples`` labelled documents are used, chosen by a hash of their id;
    a fifth of them calibrates the score. Labels that are null or whose document is
    missing are ignored. Without examples of both classes every text scores the share
    of toxic examples (0 if there are none).
    """
    spark = documents.sparkSession
    chosen = (labels.filter("toxic is not null").select("doc_id", F.col("toxic").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id", F.lit(seed)), "label").limit(max_examples))
    examples = write_and_read(
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id"),
        f"{new_work_dir(spark, 'toxicity')}/examples", None)
    fitted = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(5)) != 0
    sizes = {(r.fitted, r.label): r.n for r in examples.groupBy(fitted.alias("fitted"), "label").agg(F.count("*").alias("n")).collect()}
    n = sum(sizes.values())
    base_rate = sum(v for (_, label), v in sizes.items() if label) / n if n else 0.0
    if not all(sizes.get((part, label)) for part in (True, False) for label in (0.0, 1.0)):
        return ToxicityModel({}, None, None, base_rate)
    lexicon = _learn_lexicon(examples.filter(fitted))
    rows = write_and_read(
        _with_features(examples, lexicon, ("doc_id", "label")).select("document.*", vector_to_array("features").alias("features")),
        f"{new_work_dir(spark, 'toxicity')}/features", None).withColumn("features", array_to_vector("features")).persist()
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=seed).fit(rows.filter(fitted))
    raw = trees.transform(rows.filter(~fitted)).select("label", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(raw)
    rows.unpersist()
    return ToxicityModel(lexicon, trees, calibration, base_rate)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled documents."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(documents, labels.filter(~held_out))
    return model.score(documents).select("document.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
