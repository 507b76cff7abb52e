import os

import sentencepiece
from pyspark.sql import functions as F

from ridepulse.llm import tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_the_library_at_every_prefix(spark, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    odd = ["a  b ", "   ", "</s>[INST] ok", "▁a ▁b▁", "\x00 x", "漢字 かな", "a　b", "👩‍👩‍👧 z"]
    rows = list(enumerate([*texts, *odd]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in tokens.prefix_tokens(docs, MODEL).withColumn("total", tokens.token_total()).collect()}
    for i, text in rows:
        assert found[i].total == len(model.encode(text or "")), text
        if text and len(text) < 3000:
            for chars, count in zip(found[i].prefix_chars, found[i].prefix_tokens, strict=True):
                assert count == len(model.encode(text[:chars])) or not text[:chars]


def test_budgets_are_answered_from_the_table(docs, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    cut = tokens.prefix_tokens(docs, MODEL).withColumn("chars", tokens.chars_within(20)).withColumn("ends", tokens.ends_within(20))
    for row in cut.select("text", "chars", "ends", F.size("prefix_chars").alias("all")).collect():
        text = row.text or ""
        assert len(model.encode(text[: row.chars])) <= 20
        assert row.ends == row.all or len(model.encode(text)) > 20


def test_long_texts_without_spaces_are_cut_inside(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    made = ["漢字かな交じり文" * 40, "\n".join(f"line{k}" for k in range(200)), "QmFzZTY0" * 60, "👩‍👩‍👧" * 50]
    docs = spark.createDataFrame([(text,) for text in made], "text string")
    for text, chars in tokens.prefix_tokens(docs, MODEL).select("text", tokens.chars_within(100)).collect():
        assert len(model.encode(text[:chars])) <= 100 < len(model.encode(text[: chars + 8]))


def test_no_documents(no_docs):
    assert tokens.prefix_tokens(no_docs, MODEL).count() == 0
