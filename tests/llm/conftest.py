import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def invented_texts(seed: int = 5, count: int = 120) -> list[str | None]:
    """Made-up texts with copies, shared passages, runs of one word, odd white space, blanks and nulls."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 14))) for _ in range(400)]
    words = lambda n: rng.choices(vocabulary, k=n)
    passages = [words(rng.randint(13, 70)) for _ in range(6)]
    texts: list[str | None] = [None, "", " \n\t", "one", "tab\tand\x0bfeed \x1c  stay", "same " * 40, "same " * 55, "a b c d"]
    for _ in range(count):
        parts = words(rng.randint(1, 90))
        if rng.random() < 0.4:
            parts += [*rng.choice(passages), *words(rng.randint(0, 30))]
        if rng.random() < 0.2:
            parts += ["go"] * rng.randint(5, 40)
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    texts += [texts[20], texts[20], texts[30] + " more", "line one\nline one\n\nline two\n line one"]
    texts.append(" ".join(words(9000)))
    return texts


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return invented_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents with a clashing extra column, in shuffled order."""
    rows = [(i, text, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 3}", 1, "extra") for i, text in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, DOCS + ", n_words string").repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
