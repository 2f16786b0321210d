import os
import re

from tests.conftest import data_dir
from tidemark.llm import line_dedup
from tidemark.llm.line_dedup import documents_without_repeated_lines, without_repeated_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_rows_of_a_shingle_are_counted_without_sorting_them(spark):
    rows = spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "key long, shingle long").repartition("shingle")
    counted = line_dedup._with_count(rows)
    assert "Sort" not in counted._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.key, r.n) for r in counted.collect()) == [(1, 2), (2, 2), (3, 1)]


def plain_cut(rows):
    """Compare every line with all earlier ones."""
    seen, out = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        kept = []
        for line in (text or "").split("\n"):
            words = WORD.findall(line)
            grams = frozenset(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, len(words) > 0)))
            candidates = {o for g in grams for o in seen.get(g, ())}
            if not any(len(grams & o) >= 0.8 * len(grams | o) for o in candidates):
                kept.append(line)
            for g in grams:
                seen.setdefault(g, set()).add(grams)
        out[doc_id] = "\n".join(kept)
    return out


def test_query_equals_plain_comparison(spark):
    root = data_dir("sf0.01")
    rows = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text").collect()
    want = plain_cut(rows)
    got = {r.doc_id: r.text for r in documents_without_repeated_lines(spark, root).collect()}
    assert got == want and any(got[r.doc_id] != r.text for r in rows)


def test_changed_copies_short_lines_and_nulls(spark):
    # Made-up lines: copies of one line with different words changed, some too much.
    words = [f"w{i}" for i in range(40)]
    changed = [" ".join(words[:i] + ["new"] + words[i + 1:]) for i in range(0, 40, 3)]
    rows = [(i, f"ok\n{line}\nok", "x") for i, line in enumerate(changed)]
    rows += [(90, None, "x"), (91, "", "x"), (92, changed[0] + "\n" + changed[0] + "\n\nend", "x")]
    documents = spark.createDataFrame([*rows, (None, changed[0], None)], "doc_id long, text string, line string")
    got = without_repeated_lines(documents).collect()
    want = plain_cut([r[:2] for r in rows]) | {90: None, None: changed[0]}
    assert {r.doc_id: r.text for r in got} == want and len(got) == len(rows) + 1
    assert got[0].asDict().keys() == {"doc_id", "text", "line"}
    assert without_repeated_lines(documents.limit(0)).count() == 0


def test_repeated_short_lines_go(spark):
    # Made-up lines of one to four words, and lines without words.
    rows = [(1, "All rights reserved.\n\nend\n \nAll rights"), (2, "new\nAll  rights reserved.\n\nend\n \none two three four"),
            (3, "one two three four\nend\none two three four five")]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "new\n\n \none two three four", 3: "one two three four five"}


def test_crowds_of_lines_that_are_not_quite_alike(spark):
    # Made-up lines: one sentence with many words changed, differently each time, and a few close copies.
    words = [f"w{i}" for i in range(60)]

    def changed(seed, step):
        return " ".join(f"{w}n{seed}" if i % step == seed % step else w for i, w in enumerate(words))

    rows = [(i, changed(i, 20 + i % 5)) for i in range(60)] + [(100 + i, changed(i, 20 + i % 5) + " end") for i in range(0, 60, 7)]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = plain_cut(rows)
    assert {r.doc_id: r.text for r in got} == want and 9 <= sum(not t for t in want.values()) < 60


def test_a_very_long_text_of_repeated_lines(spark):
    # Made-up text; the further columns have names that the operator might use itself.
    rows = [(1, "same old line here again\n" * 80_000, 7, 8)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, _gone int, lines int")
    got = without_repeated_lines(documents).first()
    assert got.text == "same old line here again\n" and (got._gone, got.lines) == (7, 8)


def test_shingles_are_sorted_without_a_function_per_comparison(spark):
    sets = spark.createDataFrame([(1, [5, 7]), (2, [7, 9])], "key long, shingles array<long>")
    anew = line_dedup._sorted_anew(sets, 0.5)
    assert "lambda" not in anew._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in anew.collect()} == {(1, 1, 7), (2, 1, 7)}
