"""Runnable corpus and vector jobs over the tables under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import stored
from cohortkit.llm.covertree import exact_top_products
from cohortkit.llm.crosspolytope import near_neighbours
from cohortkit.llm.importance import resampled
from cohortkit.llm.licenses import license_notices
from cohortkit.llm.lines import without_shared_blocks
from cohortkit.llm.mixing import mixed_order
from cohortkit.llm.ngrams import learnt, scored
from cohortkit.llm.packing import packed
from cohortkit.llm.phrases import collocations
from cohortkit.llm.shingles import similar_documents
from cohortkit.llm.simhash import simhash_components, with_fingerprints
from cohortkit.llm.suffixes import without_repeats

SHINGLE_WORDS = 4
MAX_BITS = 4


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labelled documents; good ones have quality and are not toxic."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return _table(spark, root, "labels").select("doc_id", good.alias("good"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages it shares with an earlier one, and
    the lines that went."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return without_shared_blocks(docs).select(
        "doc_id", "text", F.col("_n_lines").alias("n_lines"), F.col("_cut_lines").alias("cut_lines")
    )


def quality_resampling(spark: SparkSession, root: str) -> DataFrame:
    """Each document's importance and whether it was drawn."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return resampled(docs, quality_labels(spark, root)).select(
        "doc_id", F.col("_log_ratio").alias("log_ratio"), F.col("_draw").alias("draw"), F.col("_kept").alias("kept")
    )


def sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048
    tokens, with a checksum of its ids."""
    pieces = packed(_table(spark, root, "documents"), _tokenizer(), ["doc_id"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset",
    )


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the documents, with how much of each is there."""
    return license_notices(_table(spark, root, "documents"), ["doc_id"])


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near copies."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    marked = stored(with_fingerprints(docs, SHINGLE_WORDS, keep_text=False), "fingerprints")
    return simhash_components(marked, MAX_BITS).select(
        "doc_id",
        F.lower(F.lpad(F.hex("_fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("_component").alias("component_id"),
    )


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur
    more than once, as sizes and a digest."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id",
        F.col("_n_bytes").alias("n_bytes"),
        (F.col("_n_bytes") - F.length("_kept")).alias("n_removed"),
        F.size("_removed").cast("long").alias("n_spans"),
        F.sha2("_kept", 256).alias("kept_sha256"),
    )


def source_mixing(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in a mixture that follows the sources' weights."""
    docs = _table(spark, root, "documents").select("doc_id", "source")
    return mixed_order(docs).select("doc_id", "source", F.col("_slot").alias("slot"), F.col("_place").alias("place"))


def held_out(key: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of their id, is not learnt from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-10 probability of every document under a model of four fifths of
    them, beside that of its single words."""
    docs = _table(spark, root, "documents").select("doc_id", "text", held_out().alias("held_out"))
    model = learnt(docs.where(~F.col("held_out")))
    return scored(docs, model, keep_text=False).select(
        "doc_id", "held_out", F.col("_n_tokens").alias("n_tokens"), F.col("_n_known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("_base").alias("base_score"), F.col("_score").alias("score"),
    )


def _queries(key: Column) -> Column:
    return key % 50 == 0


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products for every fiftieth vector."""
    found = exact_top_products(_table(spark, root, "embeddings"), _queries)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth one."""
    found = near_neighbours(_table(spark, root, "embeddings"), _queries)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations(_table(spark, root, "documents"))


def similar_shingle_sets(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their shingles of three words."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return similar_documents(docs).select(
        "doc_id", F.col("_n_shingles").alias("n_shingles"), F.col("_component").alias("component_id")
    )
