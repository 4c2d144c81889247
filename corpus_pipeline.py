"""Prepare ``documents`` for training: drop toxic texts, near copies and benchmark passages, then mix and shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clinicspark.llm import decontamination, jobs, mixing, sharding, simhash, toxicity
from clinicspark.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxic threshold."""
    tagged = toxicity.tag_toxicity(docs, jobs.toxicity_tagger(spark, folder), result="_toxicity")
    return tagged.where(F.col("_toxicity.score") < jobs.TOXIC_SCORE).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than one word in 20 comes from benchmark items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.find_benchmark_passages(docs, benchmark, result="_hits")
    return found.where(~decontamination.contaminated("_hits")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the weighted mix takes, repeated or cut as it says."""
    mixed = mixing.take_mix(mixing.plan_mix(docs))
    return mixed.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the shard and slot they are written to."""
    keyed = docs.withColumn("_size", F.octet_length(F.coalesce("text", F.lit("")))).withColumn("_crc", F.crc32("text"))
    return sharding.shard_by_hilbert(keyed, ["source", "lang", "_size"], ["_size", "_crc", "doc_id"],
                                     jobs.SHARDS).drop("_size", "_crc")


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("benchmark passages", drop_contaminated),
          ("source mix", mix_sources), ("shards", shard)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to all documents; what a stage returns is written and read again for the next one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
