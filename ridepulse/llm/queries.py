"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns its whole result."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm import archive, decontamination, manifest, mixing, near_duplicates, phrases, quality, repeats, sharding, tokens, word_pieces
from ridepulse.session import new_output_dir

TOKEN_LIMIT = 4096


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign every document to a shard of at most 64 MiB of text."""
    return sharding.extendible_shards(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def document_token_counts(spark: SparkSession, tables_dir: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Size every document in bytes and tokens, and how much of it fits the token limit."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = tokens.prefix_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], model), carry=["doc_id", "n_bytes"])
    return counted.select("doc_id", "n_bytes", tokens.token_total().alias("n_tokens"), (tokens.token_total() > TOKEN_LIMIT).alias("over_limit"),
                          tokens.chars_within(TOKEN_LIMIT).alias("chars_within_limit"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = quality.quality_verdicts(_table(spark, tables_dir, "documents"), carry=["doc_id"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size before and after passages of earlier documents are removed."""
    return repeats.repeat_digests(_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in a stream that follows tempered source weights."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixing.mixed(docs, mixing.tempered_weights(docs))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as a WARC record, read the archive back and say what each record holds."""
    folder = new_output_dir(spark, "archive")
    archive.write_archive(archive.warc_records(_table(spark, tables_dir, "pages")), folder)
    return archive.record_summary(archive.read_archive(spark, folder))


def encoded_documents(spark: SparkSession, tables_dir: str, model: str = "word_bpe_49k.json") -> DataFrame:
    """Encode and decode every document, and digest both results."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], model)
    tokens = word_pieces.encoded(_table(spark, tables_dir, "documents"), file, carry=["doc_id"])
    return word_pieces.decoded(tokens, file).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in every language."""
    found = phrases.collocations(_table(spark, tables_dir, "documents"), F.coalesce("lang", F.lit("und")))
    return found.withColumnRenamed("grp", "lang")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a Merkle manifest, and whether it would still verify after an edit.

    The edit puts the text of about every third document in lower case; an edited document with capitals no longer verifies.
    """
    docs = _table(spark, tables_dir, "documents")
    leaf = lambda text: manifest.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    edited = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    found = manifest.manifest(docs, "lang", "doc_id", leaf(F.col("text")), [F.col("doc_id"), F.when(edited, leaf(lower)).alias("edited_leaf")])
    root = manifest.folded(F.coalesce("edited_leaf", "leaf"), F.col("path"))
    return found.select("doc_id", "leaf", "subroot", "root", manifest.path_digest(F.col("path")).alias("proof_sha256"), root.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
