"""Jobs over the ``documents`` table and its companions; each takes the session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clinicspark.llm import (
    decontamination,
    exact_dedup,
    language_model,
    licenses,
    mixing,
    nearest,
    negatives,
    pii,
    sharding,
    simhash,
    toxicity,
    whitening,
)

TOXIC_SCORE = 0.7
SHARDS = 40


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(doc_id: str = "doc_id"):
    """True for the third of documents whose labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxicity_tagger(spark: SparkSession, folder: str) -> toxicity.Tagger:
    """A tagger trained on the labels that aren't held out."""
    return toxicity.train_tagger(_read(spark, folder, "documents"), _read(spark, folder, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, marking those whose labels the model never saw."""
    docs = toxicity.tag_toxicity(_read(spark, folder, "documents"), toxicity_tagger(spark, folder))
    return docs.select("doc_id", held_out().alias("held_out"), F.col("toxicity.score").alias("score"),
                       (F.col("toxicity.score") >= TOXIC_SCORE).cast("int").alias("predicted"),
                       F.size("toxicity.spans").alias("n_spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with weights 5, 2, 1 over the sources takes."""
    return mixing.plan_mix(_read(spark, folder, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", "taken")


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to shards of equal row counts, close in source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, folder, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return sharding.shard_by_hilbert(docs, ["source", "lang", "size"], ["size", "text_crc32", "doc_id"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it lies in passages of benchmark items, and of which items."""
    found = decontamination.find_benchmark_passages(
        _read(spark, folder, "documents").select("doc_id", "text"), _read(spark, folder, "benchmark"))
    ids = F.concat_ws(",", "benchmark_hits.item_ids")
    return found.select("doc_id", "benchmark_hits.n_words", "benchmark_hits.n_hit",
                        F.size("benchmark_hits.item_ids").cast("bigint").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), decontamination.contaminated().alias("contaminated"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text; of each, the document with the largest id stays."""
    return exact_dedup.mark_exact_duplicates(_read(spark, folder, "documents"), keep="largest")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near copies it belongs to."""
    found = simhash.near_duplicates(_read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, a digest of its places, and the words that reveal it."""
    found = pii.find_private_data(_read(spark, folder, "documents"))

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in pii.KINDS],
                        F.sha2(pii.span_list(F.col("found")), 256).alias("base_sha256"),
                        pii.span_list(F.concat("found", "revealing")).alias("spans"),
                        F.size("revealing").cast("bigint").alias("n_revealing"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a model of the whole corpus finds each document."""
    return language_model.score_documents(_read(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document, with their places."""
    found = licenses.find_licenses(_read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licenses").cast("bigint").alias("n_notices"),
                        F.array_join(F.array_sort(F.array_distinct("licenses.license")), ",").alias("names"), "licenses")


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, after one label in seven moved on to the next class.

    The moved labels put rows of one class among another's neighbours, as labelling errors do.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _read(spark, folder, "embeddings").withColumn("label", moved)
    return negatives.mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, by exact product."""
    return nearest.nearest_vectors(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the four leading components of all distinct vectors, with equal variance."""
    return whitening.whiten(_read(spark, folder, "embeddings"))
