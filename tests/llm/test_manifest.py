import hashlib

from pyspark.sql import functions as F

from tidemark.llm.manifest import fold, manifest, siblings


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The root of a list of nodes, and each node's siblings on the way up."""
    below, paths = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        upper, over = [], []
        for i in range(0, len(nodes), 2):
            for j in range(i, min(i + 2, len(nodes))):
                for member in below[j]:
                    paths[member] += [nodes[k] for k in range(i, min(i + 2, len(nodes))) if k != j]
            upper.append(sha(*nodes[i:i + 2]))
            over.append([m for b in below[i:i + 2] for m in b])
        nodes, below = upper, over
    return nodes[0], paths


def plain_manifest(rows):
    """{(doc_id, leaf): (subroot, root, joined siblings)} by plain loops."""
    groups = {}
    for doc_id, lang, text in rows:
        groups.setdefault(lang, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, lang, text), doc_id))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: climb([member[2] for member in sorted(groups[name], key=lambda m: m[:3])]) for name in names}
    root, above = climb([trees[name][0] for name in names])
    return sorted((str(member[3]), member[2], trees[name][0], root, "".join(path + above[i]))
                  for i, name in enumerate(names) for member, path in zip(sorted(groups[name], key=lambda m: m[:3]), trees[name][1]))


def check(spark, rows):
    documents = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, lang string, text string, root int")
    made = manifest(documents, ("doc_id", "lang", "text"), keep=("text",)).withColumns(
        {"siblings": siblings(F.col("proof")), "folded": fold(F.col("leaf"), F.col("proof"))}).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.siblings) for r in made) == plain_manifest(rows)
    assert all(r.folded == r.root for r in made)


def test_trees_of_every_shape(spark, monkeypatch):
    # Blocks of two leaves and swaps between four subtrees, so that small groups take several rounds.
    monkeypatch.setattr("tidemark.llm.manifest.BLOCK_LEVELS", 1)
    monkeypatch.setattr("tidemark.llm.manifest.SWAP_LEVELS", 2)
    sizes = {"a": 1, "b": 2, "c": 3, "d": 9, "e": 33, "f": 64, "é": 131, None: 17}
    check(spark, [(i * 10 + len(name or ""), name, f"text {i}") for name, n in sizes.items() for i in range(n)])


def test_odd_rows(spark):
    check(spark, [(1, "a", None), (1, "a", None), (1, "a", ""), (None, None, "x"), (2, "", "long " * 50_000), (3, "", "ünï")])
    check(spark, [(5, "only", "one row")])
    empty = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert manifest(empty, ("doc_id", "lang", "text")).count() == 0


def test_a_changed_row_leads_to_another_root(spark):
    documents = spark.createDataFrame([(i, "en", f"text {i}") for i in range(20)], "doc_id long, lang string, text string")
    made = manifest(documents, ("doc_id", "lang", "text"))
    assert made.filter(fold(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).count() == 0
