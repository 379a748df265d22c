"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and
returns a table, which is written as Parquet and read again as the next
step's ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditspark.llm.line_dedup import drop_boilerplate
from auditspark.llm.ngram_join import link_similar
from auditspark.llm.packing import pack_documents
from auditspark.llm.quality import score_quality
from auditspark.llm.storage import stored
from auditspark.llm.substring_dedup import remove_repeats
from auditspark.operators.broadcast import bounded_broadcast


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that their text and site mark as poor."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_quality(docs, labels).where("good").select(docs.columns)


def drop_site_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that a source repeats on many of its documents."""
    cut = drop_boilerplate(docs, "source")
    changed = F.col("lines_removed") > 0
    return cut.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Rows are told apart by a number of their own, as ids may be shared or
    missing. The first is the one with the smallest id; rows without one come last.
    """
    numbered = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    linked = stored(link_similar(numbered.select(F.col("__row").alias("doc_id"), "text")).select(F.col("doc_id").alias("__row"), "component_id"), "similar")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    first = linked.join(numbered.select("__row", "doc_id"), "__row").groupBy("component_id").agg(F.min_by("__row", order).alias("__row"))
    dropped = linked.join(first, "__row", "left_anti").select("__row")
    return numbered.join(bounded_broadcast(dropped), "__row", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut word sequences that an earlier document already has."""
    cut = remove_repeats(docs, keep_columns=True)
    changed = F.col("n_removed") > 0
    return cut.withColumns({"text": F.when(changed, F.col("kept_text")).otherwise(F.col("text")), "n_chars": F.when(changed, F.length("kept_text").cast("long")).otherwise(F.col("n_chars"))}).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_site_lines),
    ("near copies", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
