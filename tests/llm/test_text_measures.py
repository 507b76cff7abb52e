import re

from ridepulse.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, seen, dup = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = {w: windows.count(w) for w in set(windows)} if len(windows) < 500 else {w: 1 for w in windows}
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)


def test_measures_equal_a_plain_count(docs, texts):
    found = {r.doc_id: tuple(r)[1:6] for r in quality.measured(docs, carry=["doc_id"]).collect()}
    assert found == {i: measures(t) for i, t in enumerate(texts)}


def test_an_odd_document_is_rejected_by_the_fence_of_its_own_source(spark):
    prose = [(i, " ".join(f"w{(i * k) % 97}x" for k in range(40)), "en", "prose") for i in range(150)]
    tables = [(1000 + i, " | ".join(f"c{(i * k) % 89}y" for k in range(40)), "en", "tables") for i in range(150)]
    odd = [(5000, prose[3][1].replace(" ", " | ") + " z", "en", "prose")]
    rows = spark.createDataFrame(prose + tables + odd, "doc_id long, text string, lang string, source string")
    verdicts = {r.doc_id: r.kept and not r.base_failed for r in quality.quality_verdicts(rows).collect() if not r.base_failed}
    assert not verdicts.pop(5000)
    assert all(verdicts.values()) and any(i >= 1000 for i in verdicts) and any(i < 1000 for i in verdicts)


def test_every_row_gets_a_verdict(docs, texts, no_docs):
    judged = quality.quality_verdicts(docs)
    assert judged.count() == len(texts)
    assert quality.quality_verdicts(no_docs).count() == 0
    repeated = quality.quality_verdicts(docs.union(docs), carry=["doc_id"])
    assert repeated.count() == 2 * len(texts)
