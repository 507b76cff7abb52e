import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ridepulse.llm import manifest

FIELDS = ["doc_id", "lang", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climbed(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top over the nodes, and for each the siblings on its way up."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, k in zip(paths, at):
            run = k - k % 8
            path.append(("".join(nodes[run:k]), "".join(nodes[k + 1 : run + 8])))
        at = [k // 8 for k in at]
        nodes = [digest(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows):
    """Leaf, top of the group, root and path of every row, in order."""
    groups = sorted({row[1] for row in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for group in groups:
        held = sorted((row for row in rows if row[1] == group), key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
        trees[group] = (held, *climbed([leaf(row) for row in held]))
    root, above = climbed([trees[group][1] for group in groups])
    return [(row[0], leaf(row), top, root, path + rest) for group, rest in zip(groups, above)
            for held, top, paths in [trees[group]] for row, path in zip(held, paths)]


@pytest.mark.parametrize("groups", [["en"], [None, "", "en", "é", "z"], [f"l{k}" for k in range(11)]])
def test_every_row_proves_its_place(spark, groups):
    rng = random.Random(len(groups))
    rows = [(k, rng.choice([groups[0], rng.choice(groups[:-1] or groups)]), rng.choice([None, "", "Text é", f"Text {k}"])) for k in range(600)]
    rows += [(700, groups[-1], "alone"), (None, groups[0], "no id"), (None, groups[0], "no id"), (5, groups[0], "again")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("size", F.lit("clash")).repartition(7)
    found = manifest.manifest(docs, "lang", "doc_id", manifest.row_digest(*map(F.col, FIELDS)), [F.col("doc_id"), F.col("size")])
    checked = found.select("*", manifest.folded(F.col("leaf"), F.col("path")).alias("folded"), manifest.path_digest(F.col("path")).alias("proof"),
                           manifest.folded(F.lit("0" * 64), F.col("path")).alias("forged")).collect()
    assert all(r.folded == r.root != r.forged for r in checked)
    shown = sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in checked), key=repr)
    assert shown == sorted(expected(rows), key=repr)
    assert {(r.leaf, r.proof) for r in checked} == {(own, digest(*(a + b for a, b in path))) for _, own, _, _, path in expected(rows)}


def test_one_row_is_its_own_root(spark):
    [row] = manifest.manifest(spark.createDataFrame([(1, None, "x")], "doc_id long, lang string, text string"), "lang", "doc_id", manifest.row_digest(F.col("text")), [F.col("doc_id")]).collect()
    assert row.leaf == row.subroot == row.root and row.path == [] and re.fullmatch("[0-9a-f]{64}", row.root)


def test_no_rows(no_docs):
    assert manifest.manifest(no_docs, "lang", "doc_id", manifest.row_digest(F.col("text")), [F.col("doc_id")]).count() == 0
