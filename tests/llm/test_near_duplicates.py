import random
import re
from collections import Counter

import numpy as np
import pytest

from ridepulse.llm import near_duplicates
from ridepulse.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs(text: str | None) -> Counter:
    words = WORD.findall(text or "")
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def classes(texts: list[str | None], threshold: float = 0.8) -> dict[int, int]:
    sets, root = [runs(t) for t in texts], list(range(len(texts)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if (sets[i] & sets[j]).total() >= threshold * (sets[i] | sets[j]).total():
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in range(len(texts))}


def edited(text: str, changes: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_classes_equal_a_comparison_of_all_pairs(spark, texts):
    rng = random.Random(2)
    long = [t for t in texts if t and 60 < len(t.split()) < 500]
    made = [*texts, *(edited(t, k, rng) for t in long[:25] for k in (1, 1, 2, 4))]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"))
    expected = classes(made)
    assert {r.doc_id: r.class_id for r in found.collect()} == expected
    assert len(set(expected.values())) < len(made) - 30


@pytest.mark.parametrize("part_size", [1000, 20])
def test_links_among_many_pages_of_one_template_are_found(spark, part_size):
    template = [f"t{k}" for k in range(156)]
    page = lambda n: " ".join([*template, *(f"pair{n // 2}-{k}" for k in range(5)), *(f"page{n}-{k}" for k in range(19))])
    docs = spark.createDataFrame([(n, page(n)) for n in range(240)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(docs, part_size=part_size)
    assert {r.doc_id: r.class_id for r in found.collect()} == {n: n - n % 2 for n in range(240)}


def test_runs_of_similar_texts_are_summed_before_the_shuffle(spark):
    units = np.arange(50, dtype=np.uint64).tobytes()
    spelled = spark.createDataFrame([(n, n % 7, bytearray(units)) for n in range(60)], "doc_id long, root long, units binary").repartition(12)
    found = near_duplicates.tallied(spelled, 1024).collect()
    assert sorted(map(tuple, found)) == [(cell, 60, 0, 6) for cell in range(50)]
    parts = near_duplicates.tallied(spelled, 1024, task_bytes=len(units) * 20).groupBy("cell").agg({"n": "sum"}).collect()
    assert sorted(map(tuple, parts)) == [(cell, 60) for cell in range(50)]


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(4)
    element = np.arange(300, dtype=np.uint64) * np.uint64(77_777)
    left, right = rng.integers(1, 6, 300), rng.integers(1, 6, 300)
    row = np.repeat([0, 1], 300)
    signature = near_duplicates.dart_signatures(row, np.tile(element, 2), np.concatenate([left, right]), 3, 4000)
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert abs((signature[0] == signature[1]).mean() - similarity) < 0.04
    assert not signature[2].any() and signature[:2].all()


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    found = components(spark.createDataFrame([*chain, *star, (300, 301), (301, 300), (5, 5)], "a long, b long"))
    assert {r.id: r.root for r in found.collect()} == {
        **{i: 100 for i in range(101, 141)}, **{i: 7 for i in range(200, 260)}, 301: 300}


def test_no_documents_and_repeated_rows(spark, no_docs):
    assert near_duplicates.near_duplicate_classes(no_docs).count() == 0
    rows = spark.createDataFrame([(4, "a b c"), (4, "a b c"), (9, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates.near_duplicate_classes(rows).collect())) == [(4, 4), (4, 4), (9, 4)]
