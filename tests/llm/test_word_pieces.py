import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridepulse.llm import word_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made up for the test: special strings, word ends as text, odd spaces, combining marks and scripts without spaces.
ODD = ["It's 123 <|endoftext|>x<|startoftext|>", "<|EndOfText|> <|endoftext|", "a</w> b</w>c </w>", "\x1c a\x85b\xa0c　d", "é ́e ÉÅ İI ΑΣ", "漢字かな交じり文" * 9,
       "QmFzZTY0" * 50, "👩‍👩‍👧 z", "xqzjvk'sx'll", "  a", "\x00", "'", "ﬁ ½ ²"]


def test_ids_and_texts_equal_the_library(spark, texts):
    library = Tokenizer.from_file(MODEL)
    rows = list(enumerate([*texts, *ODD]))
    docs = spark.createDataFrame([(i, text, b"clash") for i, text in rows], "doc_id long, text string, token_ids binary").repartition(3)
    found = {r.doc_id: r for r in word_pieces.decoded(word_pieces.encoded(docs, MODEL), MODEL).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].token_ids, "<u4").tolist() == ids, text
        assert found[i].decoded_text == library.decode(ids, skip_special_tokens=False)


def test_words_are_cut_only_where_no_token_reaches():
    encoder = word_pieces.FragmentEncoder(MODEL)
    vocabulary = [token.removesuffix("</w>") for token in encoder.library.get_vocab(with_added_tokens=False)]
    parts = encoder.fragments("qzjxwvkthe")
    assert "".join(parts) == "qzjxwvkthe" and len(parts) > 1
    assert not any(a[-1] + b[0] in token for a, b in zip(parts, parts[1:]) for token in vocabulary)


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        word_pieces.FragmentEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_no_documents(no_docs):
    assert word_pieces.decoded(word_pieces.encoded(no_docs, MODEL), MODEL).count() == 0


def test_kept_words_stay_few_and_do_not_change_the_ids():
    library = Tokenizer.from_file(MODEL)
    encoder = word_pieces.FragmentEncoder(MODEL, remember=50)
    for i in range(0, 3000, 20):
        text = " ".join(["often", *(f"rare{k * 7919}" for k in range(i, i + 20)), "often"])
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) + len(encoder.older) < 200
    assert encoder.last.cache_info().maxsize <= 100_000
