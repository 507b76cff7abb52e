from pyspark.sql import functions as F

from ridepulse.llm.sharding import extendible_shards


def test_shards_fit_and_only_full_buckets_were_split(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('x', int(10 + id % 90))").alias("text"), F.lit("old").alias("shard"))
    found = extendible_shards(rows, max_bytes=5000)
    shards = {r.shard: r for r in found.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("bytes"), F.max("shard_bytes").alias("told"), F.max("shard_bits").alias("bits")).collect()}
    assert found.count() == 3000
    assert all(r.bytes == r.told <= 5000 and len(name) == r.bits for name, r in shards.items())
    for name in shards:
        sibling = name[:-1] + ("1" if name[-1] == "0" else "0")
        assert shards[name].bytes + sum(r.bytes for other, r in shards.items() if other.startswith(sibling)) > 5000


def test_large_rows_repeated_keys_and_no_rows(spark, docs, texts, no_docs):
    rows = [(1, "x" * 500)] * 40 + [(2, "y" * 9000), (3, None), (None, "z"), (4, "")]
    found = extendible_shards(spark.createDataFrame(rows, "doc_id long, text string"), max_bytes=2000)
    sizes = [r.n for r in found.groupBy("shard").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("n")).collect()]
    assert found.count() == len(rows) and sorted(sizes)[-1] in range(9000, 9002) and sorted(sizes)[-2] <= 2000
    assert extendible_shards(docs).select("shard").distinct().count() == 1
    assert extendible_shards(no_docs).count() == 0
