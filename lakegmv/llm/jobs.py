"""The corpus operators with production settings, each over the tables in one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegmv.llm import (conversation_trie, decontamination, fill_in_middle, license_scan, license_templates, line_dedup, mixing,
                         quality_classifier, quality_rules, repeated_passages, secret_scan, sharding, simhash, token_counts)

TOKENIZER = "piece_bpe_32k.model"  # in the folder that the environment variable TOKENIZER_DIR names
CONTEXT_TOKENS = 4096
SHARDS = 24


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer() -> str:
    """The tokenizer's file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of 4,096 tokens."""
    counted = documents(spark, folder).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_count(spark, F.col("text"), tokenizer()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it is there."""
    items = decontamination.split_items(spark.read.parquet(f"{folder}/benchmark.parquet"))
    return decontamination.find_leaks(documents(spark, folder), decontamination.build_indexes(items))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return simhash.near_duplicate_groups(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether its own rules and its source let it stay."""
    return quality_rules.judge(documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, its place there, and where it would go with one shard more."""
    placed = sharding.assign_shards(documents(spark, folder), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    automaton = license_scan.LicenseAutomaton(license_templates.PHRASES, license_templates.TEMPLATES)
    return (documents(spark, folder)
            .select("doc_id", license_scan.license_scan(F.col("text"), automaton).alias("found"))
            .select("doc_id", "found.*"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document once the lines that five or more share are removed, as a digest of the text left."""
    return line_dedup.drop_common_lines(documents(spark, folder)).drop("kept_text")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 50 bytes that an earlier one has, as a digest of the text left."""
    return repeated_passages.remove_repeated_passages(documents(spark, folder)).drop("kept")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Training order of all documents with sources mixed by temperature, by their tokens."""
    return mixing.mix(documents(spark, folder), token_counts.token_count(spark, F.col("text"), tokenizer()))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by known form, a digest of their places, and all spans."""
    docs = documents(spark, folder)
    model = secret_scan.train(docs)
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text"), model).alias("found"))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.FORMS]
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds(*secret_scan.FORMS)), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def conversation_prefixes(conversations: DataFrame, is_turn: Column | None = None) -> DataFrame:
    """Every beginning that conversations share, and the words saved by processing each beginning once."""
    places = conversation_trie.prefixes(conversations, is_turn=is_turn)
    endings = conversation_trie.ending_conversations(places)
    return (conversation_trie.trie(places).join(endings, "node", "left").drop("node")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))


def conversation_savings(spark: SparkSession, folder: str) -> DataFrame:
    """``conversation_prefixes`` of the conversations in a folder."""
    return conversation_prefixes(spark.read.parquet(f"{folder}/conversations.parquet"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document would be labelled good, by a model fitted to two thirds of the labels.

    The others are held out, so that scores can be compared with labels that the model never saw.
    """
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality_classifier.train(docs, labels.filter(~held_out), "quality")
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.quality_score(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut for filling in the middle, as digests of the new text and of the one rebuilt from it."""
    made = fill_in_middle.fill_in_middle(documents(spark, folder))
    rebuilt = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(rebuilt, 256).alias("restored_sha256"))
