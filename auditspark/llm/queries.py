"""The operators applied to a folder of Parquet tables, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditspark.llm.byte_model import score_texts
from auditspark.llm.fingerprints import compare_edited
from auditspark.llm.language import learn_languages, tell_languages
from auditspark.llm.line_dedup import drop_boilerplate, page_host, page_text
from auditspark.llm.ngram_join import link_similar
from auditspark.llm.packing import pack_documents
from auditspark.llm.pieces import encode_texts
from auditspark.llm.quality import score_quality
from auditspark.llm.storage import stored
from auditspark.llm.substring_dedup import remove_repeats
from auditspark.llm.toxicity import learn_toxicity, score_toxicity
from auditspark.llm.vector_dedup import link_vectors


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages as text without their site's boilerplate lines."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    texts = stored(pages.select("page_id", page_host(F.col("url")).alias("host"), page_text(F.col("html")).alias("text")), "page-texts")
    return drop_boilerplate(texts, "host")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier ones already have, and a digest of the rest."""
    cut = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def vector_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings with one label."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_quality(documents, labels).select("doc_id", "quality_score", F.col("good").alias("kept"))


def ngram_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word sequences."""
    return link_similar(spark.read.parquet(f"{data_dir}/documents.parquet"))


def byte_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a context tree and under word counts."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from three quarters of the labels.

    The others, by a checksum of doc_id, are held out to measure the scores.
    """
    documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    scored = score_toxicity(documents, learn_toxicity(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, compared with an edited copy and the next document."""
    return compare_edited(spark.read.parquet(f"{data_dir}/documents.parquet"))


def piece_encoding(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and digest of the text decoded from them."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), model_file)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packing(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents, packed into sequences of at most 2048 tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file)


def language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those whose language is known.

    The others, by a checksum of doc_id, are held out to measure the result.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    told = tell_languages(documents, learn_languages(documents.where(~held_out)))
    return told.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
