import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from ridepulse.llm import phrases


def mined(rows, least, top):
    """Brute force over (lang, text) rows: phrases of two and three words by group."""
    found = {}
    for lang in {lang for lang, _ in rows}:
        counts, words = Counter(), 0
        for _, text in (row for row in rows if row[0] == lang):
            lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
            for piece in re.split("[.,;:!?\n-\r]", lower):
                run = re.findall("[^ \t]+", piece)
                words += len(run)
                counts.update(" ".join(run[i : i + n]) for n in (1, 2, 3) for i in range(len(run) - n + 1))
        held = {p: n for p, n in counts.items() if n >= least and " " in p}
        ranked = []
        for phrase, a in held.items():
            if any(f" {phrase} " in f" {other} " and phrase != other and 100 * n >= 50 * a for other, n in held.items()):
                continue
            parts = phrase.split(" ")
            cuts = [(" ".join(parts[:k]), " ".join(parts[k:])) for k in range(1, len(parts))]
            score, _, l, r = min((1_000_000 * a * a // (counts[x] * counts[y]), k, counts[x], counts[y]) for k, (x, y) in enumerate(cuts))
            ranked.append((-score, -a, phrase.encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            found[lang, rank] = (phrase.decode(), -a, l, r, words, -score)
    return found


def compared(spark, rows, least=3, top=40):
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit("clash")).repartition(4)
    result = phrases.collocations(docs, F.coalesce("lang", F.lit("und")), least=least, top=top)
    found = {(r.grp, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in result.collect()}
    assert found == mined([(lang or "und", text) for lang, text in rows], least, top)
    return found


def test_phrases_equal_brute_force(spark):
    rng = random.Random(3)
    words = ["a", "b", "The", "of", "çà", "É", "x y", "-", "go"]
    made = [(rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for _ in range(rng.randint(0, 60)))) for _ in range(80)]
    assert len(compared(spark, made + made[:5] + [("en", None), ("en", ""), ("en", "go " * 500)])) > 60


def test_fixed_expressions_replace_their_parts(spark):
    found = compared(spark, [("en", "in spite of"), ("en", "in spite of it"), ("en", "in spite of, of in"), ("en", "the of the")])
    assert [row[0] for row in found.values()] == ["in spite of"]


def test_products_over_64_bits_are_exact(spark):
    n = 3_000_000_019
    counts = spark.createDataFrame([("en", "a b", n), ("en", "a", n + 7), ("en", "b", 2 * n + 1)], "grp string, phrase string, n long")
    assert phrases.scored(counts).first().score == 1_000_000 * n * n // ((n + 7) * (2 * n + 1))


def test_no_documents(no_docs):
    assert phrases.collocations(no_docs, F.col("lang")).count() == 0


def test_counting_runs_needs_little_memory():
    text = " ".join(f"w{k * k % 7001}" for k in range(300_000))
    tracemalloc.start()
    phrases._runs(pa.array([text]), pa.array(["en"]), 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 180 * 300_000
