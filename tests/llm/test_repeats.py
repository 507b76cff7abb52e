import re

import numpy as np

from ridepulse.llm import exchange, repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def without_repeats(texts: list[str | None], size: int) -> dict[int, tuple[int, int, str]]:
    first: dict[tuple[str, ...], int] = {}
    split = [WORD.findall(t or "") for t in texts]
    for i, words in enumerate(split):
        for k in range(len(words) - size + 1):
            first.setdefault(tuple(words[k : k + size]), i)
    kept = {}
    for i, words in enumerate(split):
        gone = {k + j for k in range(len(words) - size + 1) if first[tuple(words[k : k + size])] < i for j in range(size)}
        kept[i] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    return kept


def test_removal_equals_a_plain_search(docs, texts, monkeypatch):
    expected = without_repeats(texts, 13)
    assert sum(e[1] > 0 for e in expected.values()) > 20
    for block_bytes in (1 << 22, 3000):
        monkeypatch.setattr(exchange, "BLOCK_BYTES", block_bytes)
        found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeats.without_repeats(docs).collect()}
        assert found == expected


def test_equal_passages_get_equal_symbols():
    rng = np.random.default_rng(3)
    passage, around = rng.integers(1, 1 << 60, 200, np.uint64), rng.integers(1, 1 << 60, 100, np.uint64)
    names = np.concatenate([around[:50], passage, around[50:], passage])
    row = np.repeat([0, 1], [250, 250])
    symbols, start, size = repeats.recompress(names, row, 10)
    shared = np.intersect1d(symbols[start < 250], symbols[start >= 250])
    covered = size[(start >= 250) & np.isin(symbols, shared)].sum()
    assert covered > 120 and size.sum() == len(names)


def test_no_documents_and_rows_with_one_id(spark, no_docs):
    assert repeats.without_repeats(no_docs).count() == 0
    text = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert sorted(r.n_removed for r in repeats.without_repeats(rows).collect()) == [0, 0, 30]
