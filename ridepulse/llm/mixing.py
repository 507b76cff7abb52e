"""Interleave sources by target weight with less than one block of deviation.

Each source's rows are dealt into blocks.  In a cycle, a source with weight q supplies q blocks; block
i of it may start at slot floor(i * L / q) of the cycle's L slots and is due at ceil((i + 1) * L / q).
Taking the due block with the earliest deadline at each slot keeps every source within one block of its
target share at every point (proportionate-fair scheduling).  When a source runs out, the later cycles
share its slots among the others by the same rule, so every row is kept exactly once.

Only distinct cycle shapes are scheduled, at most two more than twice the number of sources; rows find
their slot by joins.  Null sources form a source of their own, repeated rows are separate rows, and
columns named like the added ones are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W
from pyspark.sql import functions as F

_ROWS_PER_BUCKET = 2_000


def tempered_weights(docs: DataFrame, source: str = "source", power: float = 0.5, cycle: int = 100) -> DataFrame:
    """Target weights (source, weight) that lift small sources: proportional to rows ** power, about `cycle` in sum."""
    counts = docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.count("*"), F.lit(power)).alias("share"))
    whole = F.sum("share").over(W.partitionBy(F.lit(0)))
    return counts.select("source", F.greatest(F.lit(1), F.round(F.col("share") * cycle / whole)).cast("int").alias("weight"))


def schedule(quotas: Column) -> Column:
    """The index of the source that gets each slot of a cycle, for an array of blocks per source."""
    length = F.aggregate(quotas, F.lit(0), lambda a, q: a + q)
    start = F.struct(F.transform(quotas, lambda q: F.lit(0)).alias("done"), F.array().cast("array<int>").alias("order"))

    def due(done: Column, slot: Column) -> Column:
        """The index of the startable block with the earliest deadline, lowest index first."""
        blocks = F.transform(F.arrays_zip(done.alias("d"), quotas.alias("q")), lambda x, i: F.when(
            (x["d"] < x["q"]) & (F.floor(x["d"] * length / x["q"]) <= slot),
            F.struct(F.ceil((x["d"] + 1) * length / x["q"]).alias("deadline"), i.alias("at"))))
        return F.array_min(F.filter(blocks, lambda b: b.isNotNull()))["at"]

    def step(state: Column, slot: Column) -> Column:
        return F.transform(F.array(due(state["done"], slot)), lambda pick: F.struct(
            F.transform(state["done"], lambda d, i: F.when(i == pick, d + 1).otherwise(d)).alias("done"),
            F.concat(state["order"], F.array(pick)).alias("order")))[0]

    return F.aggregate(F.sequence(F.lit(0), length - 1), start, step)["order"]


def mixed(docs: DataFrame, weights: DataFrame, key: str = "doc_id", source: str = "source", block_rows: int = 8) -> DataFrame:
    """All rows with mix_block (number of the block in the mixed order) and mix_position (number of the row).

    weights holds (source, weight) with positive whole numbers; a source that it lacks has weight 1.
    """
    kept = [c for c in docs.columns if c not in ("mix_block", "mix_position")]
    # Under names of their own, the documents' columns can't clash with those of the schedule.
    rows = docs.select(*(F.col(c).alias(f"_own_{c}") for c in kept)).withColumns({
        "_source": F.struct(F.col(f"_own_{source}").alias("source")), "_hash": F.xxhash64(f"_own_{key}")})
    buckets = max(1, rows.count() // _ROWS_PER_BUCKET)
    rows = rows.withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    filled = rows.groupBy("_source", "_bucket").agg(F.count("*").alias("held"))
    earlier = W.partitionBy("_source").orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    offsets = filled.withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
    within = W.partitionBy("_source", "_bucket").orderBy("_hash", f"_own_{key}")
    rows = rows.withColumn("_nth", F.row_number().over(within) - 1).join(
        offsets.select("_source", "_bucket", "before"), ["_source", "_bucket"]).withColumn("_nth", F.col("_nth") + F.col("before"))

    named = weights.select(F.struct("source").alias("_source"), F.greatest(F.col("weight"), F.lit(1)).cast("long").alias("weight"))
    sources = filled.groupBy("_source").agg(F.ceil(F.sum("held") / block_rows).cast("long").alias("blocks")).join(
        named, "_source", "left").withColumn("weight", F.coalesce("weight", F.lit(1)))
    # A cycle's shape changes only where a source runs out: with its last, partly filled cycle and after it.
    every = W.partitionBy(F.lit(0))
    ends = F.array_distinct(F.concat(F.array(F.lit(0).cast("long")), F.flatten(F.collect_list(
        F.array(F.floor(F.col("blocks") / F.col("weight")), F.ceil(F.col("blocks") / F.col("weight")))).over(every))))
    sources = sources.withColumn("starts", F.array_sort(ends))

    shapes = sources.groupBy("starts").agg(F.array_sort(F.collect_list(F.struct("_source", "weight", "blocks"))).alias("s")).select(
        "s", "starts", F.posexplode("starts").alias("shape", "cycle")).withColumn(
        "quotas", F.transform("s", lambda x: F.greatest(F.lit(0), F.least(x["weight"], x["blocks"] - F.col("cycle") * x["weight"])).cast("int"))).withColumn(
        "slots", F.aggregate("quotas", F.lit(0), lambda a, q: a + q)).filter("slots > 0")
    until = F.try_element_at("starts", F.col("shape") + 2)
    before = W.partitionBy("starts").orderBy("cycle").rowsBetween(W.unboundedPreceding, -1)
    slots = shapes.withColumn("first_block", F.coalesce(F.sum((until - F.col("cycle")) * F.col("slots")).over(before), F.lit(0))).select(
        "s", "shape", "cycle", "slots", "first_block", F.posexplode(schedule(F.col("quotas"))).alias("slot", "at"))
    slots = slots.withColumn("turn", F.row_number().over(W.partitionBy("shape", "at").orderBy("slot")) - 1).select(
        F.expr("s[at]._source").alias("_source"), "shape", "turn", "cycle", "slots", "first_block", "slot")

    block, cycle = F.floor(F.col("_nth") / block_rows), F.floor(F.col("_block") / F.col("weight"))
    # There are few sources and slots: copies of them go to the rows, so that whole documents aren't moved to join them.
    dealt = rows.withColumn("_block", block).join(F.broadcast(sources.select("_source", "weight", "starts")), "_source").withColumns({
        "_cycle": cycle, "turn": F.pmod("_block", "weight").cast("int")}).withColumn(
        "shape", F.size(F.filter("starts", lambda c: c <= F.col("_cycle"))) - 1)
    placed = dealt.join(F.broadcast(slots), ["_source", "shape", "turn"])
    at = F.col("first_block") + (F.col("_cycle") - F.col("cycle")) * F.col("slots") + F.col("slot")
    return placed.withColumn("mix_block", at.cast("long")).withColumn(
        "mix_position", F.col("mix_block") * block_rows + F.pmod("_nth", F.lit(block_rows))).select(
        *(F.col(f"_own_{c}").alias(c) for c in kept), "mix_block", "mix_position")
