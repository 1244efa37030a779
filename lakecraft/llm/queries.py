"""Jobs over the text tables of one folder, each taking ``(spark, folder)``."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.llm.decontaminate import benchmark_overlap
from lakecraft.llm.exact_duplicates import exact_copies, one_spaced
from lakecraft.llm.html_text import learn_weights, with_main_text
from lakecraft.llm.language_id import train_language_model, with_language
from lakecraft.llm.licenses import find_licenses
from lakecraft.llm.lm_scoring import with_lm_score
from lakecraft.llm.mixing import mix_sources
from lakecraft.llm.near_duplicates import near_duplicate_groups
from lakecraft.llm.toxicity import train_toxicity_index, with_toxicity
from lakecraft.llm.vector_clusters import cluster_vectors, whole_vectors
from lakecraft.session import apply_conf
from lakecraft.sources.tables import Bronze

# Scores from here on count as toxic.
TOXIC_SCORE = 0.3


def text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    apply_conf(spark)
    return Bronze(spark, folder).table(name)


def _held_out(fold: int, folds: int) -> Column:
    """Documents kept out of training: one fold by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third is held out of training."""
    docs = text_table(spark, folder, "documents")
    held_out = _held_out(1, 3)
    model = train_language_model(docs.where(~held_out))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes from every document when sources weigh 1, 2 and 3 in turn."""
    return mix_sources(text_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie inside a benchmark passage."""
    docs = text_table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_overlap(docs, text_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", F.col("overlap.n_words").cast("long").alias("n_words"), F.col("overlap.n_hit").cast("long").alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, at 85 percent; the smallest id of a group is kept."""
    return near_duplicate_groups(text_table(spark, folder, "documents"), percent=85).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out of training."""
    docs, labels = text_table(spark, folder, "documents"), text_table(spark, folder, "labels")
    held_out = _held_out(2, 4)
    index = train_toxicity_index(docs, labels.where(~held_out))
    return with_toxicity(docs.select("doc_id", "text"), index).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= TOXIC_SCORE).cast("int").alias("predicted"), F.col("toxicity.evidence").alias("evidence"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = text_table(spark, folder, "pages")
    found = with_main_text(pages.select("page_id", "url", "html"), learn_weights(pages), into="text")
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and texts found in the documents."""
    return find_licenses(text_table(spark, folder, "documents"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document; ``score`` is the mean per word, null without words."""
    scored = with_lm_score(text_table(spark, folder, "documents").select("doc_id", "text"))
    return scored.select("doc_id", "lm.n_tokens", "lm.log_likelihood",
                         F.try_divide("lm.log_likelihood", "lm.n_tokens").alias("score"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts, but for white space; the one with the smallest id is kept."""
    digest = F.sha2(one_spaced(F.col("text")).cast("binary"), 256)
    return exact_copies(text_table(spark, folder, "documents"), text_sha256=digest).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the embeddings after three rounds, with their spread.

    The first centroids are the vectors whose ids have the smallest digests, so reruns agree.
    """
    vectors = whole_vectors(text_table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding", dims=64, scale=64)
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "embedding").limit(16).collect()
    found = cluster_vectors(vectors, [r["embedding"] for r in first], rounds=3, vector="embedding")
    inertia = {r["cluster"]: r["total"] for r in found.vectors.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids]
    spread = spark.createDataFrame([(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
                                   "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.vectors.join(F.broadcast(spread), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
