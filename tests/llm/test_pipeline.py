"""The corpus pipeline's stages on small tables."""

import pytest

import corpus_pipeline

CLASHING = ["n_words", "kept", "base_failed", "weight", "slot", "cycle", "turn", "shape", "cell"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)


def text(kind: str, words: int = 60) -> str:
    return " ".join(f"{kind}{n}" for n in range(words))


def document(doc_id: int | None, words: str | None, source: str | None = "s") -> tuple:
    return doc_id, words, "en", source, 1, *(f"own {c}" for c in CLASHING)


def run(spark, folder, documents: list[tuple], items: list[tuple]) -> list:
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_near_duplicate_stage_keeps_one_text_of_each_whatever_its_id(spark):
    words = [text(kind) for kind in "abcd"]
    docs = spark.createDataFrame(
        [(1, words[0]), (2, words[0]), (3, words[1]), (None, words[2]), (3, words[1]), (3, words[3]), (None, words[2])], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == words


def test_all_stages_on_missing_and_shared_ids_and_clashing_names(spark, tmp_path):
    item = text("item", 30)
    good = [document(n % 40, text(f"good{n}-"), "ab"[n % 5 == 0]) for n in range(60)]
    documents = [*good, good[7], document(None, text("none")), document(None, text("leak") + " " + item), document(3, item), document(5, None), document(6, "too short")]
    found = run(spark, tmp_path, documents, [(1, item), (None, None)])
    assert sorted((r.doc_id or -1, r.text) for r in found) == sorted((d[0] or -1, d[1]) for d in [*good, document(None, text("none"))])
    assert all(r[c] == f"own {c}" for r in found for c in CLASHING)
    # Eight rows of a source make a block; the smaller source isn't left for the end.
    order = "".join(r.source for r in sorted(found, key=lambda r: r.mix_order))
    assert len({r.mix_order for r in found}) == len(found) and "b" in order[:32]


@pytest.mark.parametrize("documents", [[], [document(1, None), document(None, "")]])
def test_all_stages_on_tables_without_texts(spark, tmp_path, documents):
    assert run(spark, tmp_path, documents, []) == []


def test_each_stage_writes_the_documents_once(spark, tmp_path, monkeypatch):
    written, stored = [], corpus_pipeline.stored
    monkeypatch.setattr(corpus_pipeline, "stored", lambda rows, name: written.append(name) or stored(rows, name))
    found = run(spark, tmp_path, [document(n, text(f"good{n}-")) for n in range(5)], [])
    assert len(found) == 5 and len(written) == len(corpus_pipeline.STAGES)
