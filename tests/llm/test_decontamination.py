import random

import numpy as np

from ridepulse.llm import decontamination


def smith_waterman(a: list[int], b: list[int]) -> int:
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (1 if x == y else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table))


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(1)
    item, passages = rng.integers(0, 4, 12), rng.integers(0, 4, (20, 30))
    assert list(decontamination.align(item, passages)) == [smith_waterman(list(item), list(p)) for p in passages]


def test_whole_and_edited_copies_are_found_and_others_left_alone(spark, no_docs):
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(3000)]
    common = ["the", "of", "and", "to"]
    words = lambda n: [rng.choice(common if rng.random() < 0.3 else vocabulary) for _ in range(n)]
    items = [words(rng.randint(15, 50)) for _ in range(30)]
    docs, expected = [(k, " ".join(words(rng.randint(5, 400)))) for k in range(100)], set()
    for k, item in enumerate(items):
        copy = [w if i % 9 != 4 else "changed" for i, w in enumerate(item)]
        docs += [(1000 + k, " ".join([*words(200), *item, *words(50)]).upper() + "!"), (2000 + k, ", ".join([*words(20), *copy, *words(3000)])),
                 (3000 + k, " ".join([*words(30), *item[: len(item) // 4], *words(30)]))]
        expected |= {(1000 + k, k), (2000 + k, k)}
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, items)), (98, None), (99, "")], "item_id long, text string")
    rows = spark.createDataFrame([*docs, (9000, None), (9001, "")], "doc_id long, text string")
    found = decontamination.contaminated(rows, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert all(r.overlap == 1 for r in found if r.doc_id < 2000)
    assert decontamination.contaminated(no_docs, benchmark).count() == 0
    assert decontamination.contaminated(rows, benchmark.limit(0)).count() == 0


def test_parts_are_found_when_no_document_holds_the_whole_item(spark):
    edited, halved, parted = ([f"{name}{k}" for k in range(20)] for name in "abc")
    docs = [(0, " ".join("changed" if k in (3, 8, 13, 18) else w for k, w in enumerate(edited))),
            *((k, " ".join(["before", *halved[:10], "after"])) for k in range(1, 30)),
            (30, " ".join([*parted[17:], *(f"x{k}" for k in range(200)), *parted[:17]]))]
    benchmark = spark.createDataFrame([*enumerate(map(" ".join, (edited, halved, parted)))], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {tuple(r) for r in found.collect()} == {(0, 0, 0.6), *((k, 1, 0.5) for k in range(1, 30)), (30, 2, 0.85)}
