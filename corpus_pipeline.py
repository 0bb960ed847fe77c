"""From raw documents to a sharded training corpus.

Each stage takes the documents that the one before it kept and returns those it keeps, with the same columns: null and empty texts
fail the quality rules, and rows that repeat an id stay or go together. The last one moves them to their shards. Stages are
written as Parquet in between, so a run that failed goes on with the stage it failed in.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakegmv import __version__
from lakegmv.llm import decontamination, jobs, mixing, quality_rules, sharding, simhash, token_counts
from lakegmv.session import checkpoint_root, fingerprint, finished_copy, new_copy

SHARDS = 24


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail quality rules, whose limits follow each host's record.

    Null, empty and short texts fail. Rows that repeat a document are judged alike.
    """
    return quality_rules.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Texts without a word, null ones included, are one group. Rows that repeat an id are one document.
    """
    return simhash.keep_one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Null and empty texts hold none, and repeated rows are judged alike."""
    items = decontamination.split_items(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return decontamination.without_leaks(docs, decontamination.build_indexes(items))


def order_folder(spark: SparkSession, sf_dir: str) -> str:
    """Where the training orders of a folder's documents are kept between stages."""
    return f"{checkpoint_root(spark)}/lakegmv/order/{hashlib.sha256(sf_dir.encode()).hexdigest()[:16]}"


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, so that sources near their target weights.

    Their order in training is stored for the next stage. Null and empty texts count as one token, and rows that repeat an
    id each pass.
    """
    tokens = token_counts.token_count(spark, F.col("text"), jobs.tokenizer())
    return mixing.repeat_documents(docs, tokens, order_folder=order_folder(spark, sf_dir))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Move each document to its shard and to a slot there, in the order of the mixture; by a hash if they weren't mixed.

    Null texts have no bytes. Rows that repeat an id get slots of their own.
    """
    return sharding.into_shards(docs, SHARDS, order=mixing.order_of(docs, order_folder(spark, sf_dir)))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontaminate", decontaminate),
    ("mix", mix),
    ("shard", shard),
]


def run_folder(spark: SparkSession, sf_dir: str) -> str:
    """Where the stages of a folder's documents are written. New files there, or other settings, give another place."""
    inputs = fingerprint(spark, [f"{sf_dir}/{table}.parquet" for table in ("documents", "benchmark")])
    settings = hashlib.sha256("|".join([sf_dir, inputs, __version__, str(SHARDS), *(name for name, _ in STAGES)]).encode())
    return f"{checkpoint_root(spark)}/lakegmv/corpus/{settings.hexdigest()[:16]}"


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder. Stages that an earlier run finished aren't repeated."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, sf_dir)
    for name, stage in STAGES:
        path = finished_copy(spark, f"{folder}/{name}")
        if path is None:
            path = new_copy(f"{folder}/{name}")
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
