"""From raw documents to training shards.

Each stage takes (spark, docs, tables_dir), works on all documents that the one before kept, and returns
a DataFrame that is written as Parquet before the next begins.  All but the last keep the columns of the
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.components import stored
from ridepulse.llm.decontamination import contaminated
from ridepulse.llm.mixing import mixed, tempered_weights
from ridepulse.llm.near_duplicates import near_duplicate_classes
from ridepulse.llm.quality import quality_verdicts
from ridepulse.llm.sharding import extendible_shards


_ROW = "_stage_row"


def _numbered(docs: DataFrame, name: str) -> DataFrame:
    """The documents with a number for each row, stored so that it stays; ids may be missing or shared by different texts.

    Documents that were stored with their numbers are not written again.
    """
    return docs if _ROW in docs.columns else stored(docs.withColumn(_ROW, F.monotonically_increasing_id()), name)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    used = ("text", "lang", "source")
    apart = docs.select(*(F.col(c).alias(c if c in used else f"_own_{c}") for c in docs.columns))
    return quality_verdicts(apart).filter("kept").select(*(F.col(c if c in used else f"_own_{c}").alias(c) for c in docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates, whatever their ids."""
    rows = _numbered(docs, "numbered")
    firsts = near_duplicate_classes(rows, doc_id=_ROW).select(F.col("class_id").alias(_ROW)).distinct()
    return rows.join(firsts, _ROW, "left_semi").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, and no others that share their id."""
    rows = _numbered(docs, "numbered")
    found = contaminated(rows, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), doc_id=_ROW)
    return rows.join(found.select(F.col("doc_id").alias(_ROW)).distinct(), _ROW, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Order documents so that every stretch of them follows the sources' target weights."""
    return mixed(docs, tempered_weights(docs)).repartitionByRange("mix_position").sortWithinPartitions("mix_position").select(*docs.columns)


def cut_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its shard, and mix_order: sorted by it, a shard's documents follow the source mix.

    The documents must come from a Parquet table written in mixed order, whose part numbers and row numbers say the order.
    """
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long")
    order = F.coalesce(part, F.lit(0)) * F.lit(1 << 40) + F.col("_metadata.row_index")
    return extendible_shards(docs.select(*(c for c in docs.columns if c != "mix_order"), order.alias("mix_order")))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        # Each stage's table holds a number for each row, so that the next needs no numbered copy of it.
        kept = stage(spark, docs, tables_dir).withColumn(_ROW, F.monotonically_increasing_id())
        docs = stored(kept, name.replace(" ", "-"))
    return docs.drop(_ROW)
