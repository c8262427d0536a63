"""From raw documents to packed training sequences.

Stages run in order; each reads what the one before it wrote as Parquet:

1. ``quality``: documents that importance resampling does not draw go.
2. ``lines``: passages shared with an earlier document go.
3. ``near_copies``: one document of each group of near copies stays.
4. ``mixture``: documents are put in the order of a mixture of their sources.
5. ``sequences``: the texts are packed into sequences of 2048 tokens.

All stages but the last return the columns of the documents table; the mixture
adds ``mixture_place``, since files are not read back in the order of their rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.common import plain, stored
from cohortkit.llm.importance import resampled
from cohortkit.llm.lines import without_shared_blocks
from cohortkit.llm.mixing import mixed_order
from cohortkit.llm.packing import packed
from cohortkit.llm.queries import MAX_BITS, SHINGLE_WORDS, quality_labels
from cohortkit.llm.simhash import simhash_components, with_fingerprints


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn by their importance for text labelled good."""
    return plain(resampled(docs, quality_labels(spark, sf_dir)).where("_kept"))


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds.  ``n_chars``
    follows the text; a document of which nothing is left goes."""
    cut = without_shared_blocks(docs)
    emptied = (F.size("_cut_lines") > 0) & (F.trim("text") == "")
    cut = cut.where(~F.coalesce(emptied, F.lit(False)))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.size("_cut_lines") > 0, length).otherwise(F.col("n_chars")))
    return plain(cut)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document, by id, of each group of near copies."""
    marked = with_fingerprints(docs, SHINGLE_WORDS).withColumn("_row", F.monotonically_increasing_id())
    marked = stored(marked, "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row").alias("_order")
    grouped = simhash_components(marked.select("_fingerprint", order), MAX_BITS, key="_order")
    first = grouped.where("_order._row = _component._row").select("_order._row")
    return plain(marked.join(first, "_row", "left_semi"))


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, written in the order of the mixture, with their place."""
    return plain(mixed_order(docs).orderBy("_place").withColumn("mixture_place", F.col("_place")))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and place in a sequence.
    Sequences are numbered by task, so tasks take ranges of the mixture."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = docs.repartitionByRange("mixture_place").sortWithinPartitions("mixture_place")
    return packed(docs, tokenizer, ["doc_id", "source"])


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_copies", near_copies),
    ("mixture", mixture),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
