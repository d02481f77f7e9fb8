"""The operators with production settings over a folder of input tables: ``(spark, sf_dir) -> DataFrame``."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.llm.decontamination import benchmark_leaks
from tallygate.llm.lines import deduplicate_lines
from tallygate.llm.main_text import extract_main_text
from tallygate.llm.mixing import mixing_rates
from tallygate.llm.near_duplicates import near_duplicates
from tallygate.llm.ppm import language_scores
from tallygate.llm.pseudonyms import pseudonymise
from tallygate.llm.quality import quality_rules
from tallygate.llm.substrings import remove_repeated_passages
from tallygate.llm.suffixes import remove_shared_strings

# Shares of all tokens that the training mix is to have of each kind of text.
DOMAIN_TARGETS = {"clean": 0.94, "low_quality": 0.05, "toxic": 0.01}


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def labelled_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from the labels: toxic before low quality before clean."""
    domain = "CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'low_quality' WHEN quality = 1 THEN 'clean' END"
    return labels.selectExpr("doc_id", f"{domain} AS domain").where("domain IS NOT NULL")


def leaked_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item."""
    return benchmark_leaks(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    return quality_rules(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier document or line already has."""
    return deduplicate_lines(_table(spark, sf_dir, "documents"))


def document_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sampling rate of every document for the target mix of domains."""
    return mixing_rates(
        _table(spark, sf_dir, "documents"), labelled_domains(_table(spark, sf_dir, "labels")), DOMAIN_TARGETS
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, over shingles of two words."""
    return near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=2)


def pseudonymous_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms.

    The key is the setting ``spark.tallygate.pseudonyms.secret``; without one, each run draws its own, so that
    pseudonyms link documents within the run but not between runs.
    """
    key = spark.conf.get("spark.tallygate.pseudonyms.secret", None) or secrets.token_hex(32)
    return pseudonymise(_table(spark, sf_dir, "documents"), key)


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(_table(spark, sf_dir, "pages"))


def documents_without_shared_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that a smaller document has too."""
    return remove_shared_strings(_table(spark, sf_dir, "documents"), min_bytes=50).drop("kept")


def document_language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them, chosen by checksum, is held out of training."""
    documents = _table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_scores(documents, documents.where(~held_out)).withColumn("held_out", held_out)


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that stand earlier in the corpus."""
    return remove_repeated_passages(_table(spark, sf_dir, "documents"), min_words=20).drop("text")
