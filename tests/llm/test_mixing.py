import re
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from ridepulse.llm.mixing import mixed, schedule, tempered_weights


def test_every_prefix_of_a_cycle_is_within_one_block(spark):
    for quotas in ([5, 3, 1, 1], [1] * 7, [50, 30, 19, 1], [13, 0, 7], [1]):
        order = spark.range(1).select(schedule(F.array(*map(F.lit, quotas)))).first()[0]
        assert Counter(order) == {i: q for i, q in enumerate(quotas) if q}
        for slot in range(1, len(order) + 1):
            for i, quota in enumerate(quotas):
                assert abs(order[:slot].count(i) - Fraction(quota * slot, len(order))) < 1


def test_all_rows_stay_and_follow_the_weights_while_sources_last(spark):
    held = {"a": 1200, "b": 500, None: 90, "d": 3}
    rows = [(i, s, "old") for s, n in held.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_block string").repartition(3)
    weights = spark.createDataFrame([("a", 5), ("b", 3), (None, 2)], "source string, weight int")
    found = mixed(docs, weights, block_rows=1).orderBy("mix_position").collect()
    assert [r.mix_position for r in found] == list(range(len(rows)))
    assert Counter(r.source for r in found) == held
    order = [r.source for r in found]
    for stop in range(1, 33):
        for source, weight in (("a", 5), ("b", 3), (None, 2), ("d", 1)):
            assert abs(order[:stop].count(source) - Fraction(weight * stop, 11)) < 1


def test_blocks_stay_together(spark, no_docs):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 7, "x").otherwise("y").alias("source"))
    found = mixed(docs, tempered_weights(docs, cycle=10), block_rows=8)
    assert found.groupBy("mix_block").agg(F.count_distinct("source").alias("n"), F.count("*").alias("held")).filter("n > 1 or held > 8").isEmpty()
    assert found.select("mix_position").distinct().count() == 1000
    assert mixed(no_docs, tempered_weights(no_docs)).count() == 0


def test_whole_documents_move_only_once(docs, capsys):
    mixed(docs, tempered_weights(docs)).explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[.*_own_text", capsys.readouterr().out)) == 1
