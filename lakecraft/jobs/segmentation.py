"""RFM segmentation jobs.

A ``SegmentationRun`` derives every artefact of one run from the same
labelling: features, z-scores (checkpointed to the shared folder, which cuts
lineage and survives executor loss), the k-means labels and the named
segments.  Each job below builds one run and returns one artefact.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.jobs.context import lakehouse
from lakecraft.operators import stats
from lakecraft.plans import churn, clustering, gold, rfm, segment_reports
from lakecraft.session import new_run_dir, shared_dir

K = 5
SEED = 42
STARTS = 10
MAX_ITER = 300
SWEEP_KS = range(2, 11)
SWEEP_THREADS = 3
QUARTER_DAYS = 90


class SegmentationRun:
    def __init__(self, spark: SparkSession, folder: str, k: int = K, seed: int = SEED, starts: int = STARTS):
        self.spark = spark
        self.lh = lakehouse(spark, folder)
        self.k, self.seed, self.starts = k, seed, starts
        shared_dir(spark)

    @cached_property
    def enriched(self) -> DataFrame:
        return self.lh.gold.enriched_sales

    @cached_property
    def recency(self) -> DataFrame:
        return rfm.customer_recency(self.enriched)

    @cached_property
    def features(self) -> DataFrame:
        return rfm.rfm_features(self.lh.gold.customer_lifetime_value, self.recency).checkpoint()

    @cached_property
    def scaled(self) -> DataFrame:
        """Z-scores, hash-partitioned and sorted by customer id before the
        checkpoint, so seeded k-means sees the same rows in the same order on
        every run."""
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        z = stats.standardize(self.features, rfm.FEATURES, ["customer_id"])
        return z.repartition(parts, "customer_id").sortWithinPartitions("customer_id").checkpoint()

    @cached_property
    def centres(self) -> list[list[float]]:
        return clustering.fit_kmeans(self.scaled, list(rfm.Z_FEATURES), self.k, self.seed, self.starts,
                                     MAX_ITER)

    @cached_property
    def labels(self) -> DataFrame:
        labelled = clustering.label_by(self.scaled, list(rfm.Z_FEATURES), self.centres, "monetary_z")
        return labelled.select("customer_id", *rfm.Z_FEATURES, "cluster").checkpoint()

    @cached_property
    def labelled(self) -> DataFrame:
        return rfm.with_features(self.labels, self.features)

    @cached_property
    def profile(self) -> DataFrame:
        return rfm.cluster_profile(self.labelled)

    @cached_property
    def names(self) -> DataFrame:
        return rfm.name_segments(self.profile)

    @cached_property
    def named(self) -> DataFrame:
        return rfm.named(self.labelled, self.names)

    @cached_property
    def segments(self) -> DataFrame:
        """The segment of each customer, stored for follow-up reports and read back."""
        path = os.path.join(new_run_dir(self.spark, "segments"), "customer_segments")
        self.named.select("customer_id", "cluster", "cluster_name").write.parquet(path)
        return self.spark.read.parquet(path)

    def silhouettes(self) -> DataFrame:
        return clustering.silhouette_exact(self.labels, "customer_id", list(rfm.Z_FEATURES))

    def davies_bouldin(self) -> DataFrame:
        return clustering.davies_bouldin(self.labels, list(rfm.Z_FEATURES))

    def executive_summary(self) -> DataFrame:
        base = self.named.agg(F.count(F.lit(1)).alias("total_customers"),
                              F.sum("monetary").alias("total_revenue"),
                              F.count_distinct("cluster_name").cast("int").alias("segments"))
        analysis_date = self.recency.agg(F.max("analysis_date")).scalar()
        silhouette = self.silhouettes().agg(F.avg("silhouette")).scalar()
        db = self.davies_bouldin().select("davies_bouldin").scalar()
        return base.select(analysis_date.alias("analysis_date"), "total_customers", "total_revenue",
                           "segments", silhouette.alias("silhouette"), db.alias("davies_bouldin"))


def customer_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Days from each buyer name's last purchase to the latest sale date."""
    return rfm.customer_recency(lakehouse(spark, folder).gold.enriched_sales)


def rfm_features(spark: SparkSession, folder: str) -> DataFrame:
    """Recency (matched by first name), frequency and monetary value per spending customer."""
    gold = lakehouse(spark, folder).gold
    return rfm.rfm_features(gold.customer_lifetime_value, rfm.customer_recency(gold.enriched_sales))


def rfm_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the three features."""
    return stats.describe(rfm_features(spark, folder), rfm.FEATURES)


def rfm_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct, NULL and row counts of the segmentation inputs, with the sales date range."""
    gold = lakehouse(spark, folder).gold
    clv = rfm.spenders(gold.customer_lifetime_value).select(
        "customer_id", "first_name", "total_spent", "total_transactions")
    sales = rfm.recency_input(gold.enriched_sales).select("customer_name", "sale_date", "sale_price")
    return rfm.column_profile(clv, sales)


def rfm_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty equal-width bins per feature, empty bins included."""
    return stats.histogram(rfm_features(spark, folder), rfm.FEATURES, 50)


def rfm_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of features."""
    return stats.correlation_matrix(rfm_features(spark, folder), rfm.FEATURES)


def rfm_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Population z-scores of the features per customer."""
    return stats.standardize(rfm_features(spark, folder), rfm.FEATURES, ["customer_id"])


def kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Five clusters on the z-scores, best of ten seeded starts, converged.

    The labelled customers are stored for the segment reports and read back.
    """
    path = os.path.join(new_run_dir(spark, "segments"), "labelled_customers")
    SegmentationRun(spark, folder).labels.write.parquet(path)
    return spark.read.parquet(path)


def kmeans_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Inertia, silhouette and Davies-Bouldin for k = 2..10, with the best k by each score.

    The silhouette is the exact mean over all customers.  The segmentation's own k
    keeps its labelling, all others are fitted together, and one pass over the
    distances scores them all.
    """
    run = SegmentationRun(spark, folder)
    cols = list(rfm.Z_FEATURES)
    others = [k for k in SWEEP_KS if k != run.k]
    fits = dict(zip(others, clustering.fit_each_k(run.scaled, cols, others, SEED, STARTS, MAX_ITER)))
    labelled = run.scaled
    for k in SWEEP_KS:
        labelled = clustering.label_by(labelled, cols, fits.get(k) or run.centres, "monetary_z").withColumnRenamed("cluster", f"k{k}")
    labelled = labelled.checkpoint()
    labels = [f"k{k}" for k in SWEEP_KS]
    silhouettes = (clustering.silhouettes_exact(labelled, "customer_id", cols, labels)
                   .agg(*[F.avg(f"silhouette_{c}").alias(c) for c in labels]).first())

    def score(k: int) -> tuple:
        one = labelled.select(*cols, F.col(f"k{k}").alias("cluster"))
        inertia = clustering.inertia(one, cols).first()["inertia"]
        return k, float(inertia), silhouettes[f"k{k}"], clustering.davies_bouldin(one, cols).first()["davies_bouldin"]

    with ThreadPoolExecutor(max_workers=SWEEP_THREADS) as pool:
        results = list(pool.map(score, SWEEP_KS))
    rows = spark.createDataFrame(results, "k int, inertia double, silhouette double, davies_bouldin double")
    w = Window.partitionBy()
    best_sil = F.min_by("k", F.struct(-F.col("silhouette"), F.col("k"))).over(w)
    best_db = F.min_by("k", F.struct(F.col("davies_bouldin"), F.col("k"))).over(w)
    return rows.select("k", "inertia", "silhouette", "davies_bouldin",
                       (F.col("k") == best_sil).alias("best_by_silhouette"),
                       (F.col("k") == best_db).alias("best_by_davies_bouldin"))


def cluster_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Exact silhouette of every labelled customer."""
    return SegmentationRun(spark, folder).silhouettes()


def silhouette_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Mean silhouette over up to 10,000 hash-chosen anchor customers."""
    run = SegmentationRun(spark, folder)
    return clustering.silhouette_estimate(run.labels, "customer_id", list(rfm.Z_FEATURES))


def davies_bouldin_index(spark: SparkSession, folder: str) -> DataFrame:
    """Davies-Bouldin index of the five-cluster labelling."""
    return SegmentationRun(spark, folder).davies_bouldin()


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size, share and rounded means and medians per cluster."""
    return SegmentationRun(spark, folder).profile


def name_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment name of each cluster from its rank sum."""
    return SegmentationRun(spark, folder).names


def segment_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Size and mean features per named segment."""
    return rfm.segment_comparison(SegmentationRun(spark, folder).named)


def segment_radar(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 0-100 feature scores per named segment."""
    return rfm.segment_radar(SegmentationRun(spark, folder).named)


def segment_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per segment and feature."""
    return rfm.segment_box_stats(SegmentationRun(spark, folder).named)


def _write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV in the frame's order (one ordered file per range partition)."""
    df.write.mode("overwrite").option("header", True).csv(path)


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The segment table, also written as a headed CSV file in share order."""
    summary = rfm.segment_summary(SegmentationRun(spark, folder).named)
    _write_csv(summary, os.path.join(new_run_dir(spark, "segments"), "segment_summary"))
    return summary


def segment_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Running customer and revenue shares and the core segments."""
    return rfm.segment_pareto(rfm.segment_summary(SegmentationRun(spark, folder).named))


def segment_export(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with segment and priority, also written as a headed CSV file."""
    export = rfm.segment_export(SegmentationRun(spark, folder).named)
    _write_csv(export, os.path.join(new_run_dir(spark, "segments"), "segment_export"))
    return export


def repeat_purchase_interval_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Median days between purchase days per segment, to time follow-up offers."""
    run = SegmentationRun(spark, folder)
    return segment_reports.purchase_intervals(run.segments, run.lh.silver.sales)


def segment_product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle models that each segment buys more or less often than all segments do."""
    run = SegmentationRun(spark, folder)
    return segment_reports.product_affinity(run.segments, run.lh.silver.sales, run.lh.silver.vehicles)


def segment_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per pair of segment one quarter ago and segment now.

    Both labels of every customer and the cluster means that placed them are
    stored beside each other.
    """
    run = SegmentationRun(spark, folder)
    root = new_run_dir(spark, "movement")
    silver = run.lh.silver
    latest = run.recency.agg(F.max("analysis_date")).first()[0]
    sales = silver.sales.where(F.col("sale_date") <= F.date_sub(F.lit(latest).cast("date"), QUARTER_DAYS))
    before = rfm.rfm_features(gold.customer_lifetime_value(silver.customers, sales),
                              rfm.customer_recency(gold.enriched_sales(sales, silver.customers, silver.vehicles)))
    means = run.labels.groupBy("cluster").agg(*[F.avg(z).alias(z) for z in rfm.Z_FEATURES])
    means.write.parquet(os.path.join(root, "cluster_means"))
    means = spark.read.parquet(os.path.join(root, "cluster_means")).orderBy("cluster").collect()
    names = {row["cluster"]: row["cluster_name"] for row in run.names.collect()}
    earlier = segment_reports.earlier_segments(before, run.features, means, names)
    segment_reports.both_segments(earlier, run.segments).write.parquet(os.path.join(root, "customer_segments"))
    return segment_reports.movement(spark.read.parquet(os.path.join(root, "customer_segments")))


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a buyer does not buy again within a year, beside the outcome."""
    silver = lakehouse(spark, folder).silver
    return churn.churn_prediction(silver.sales, silver.customers)


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row summary of the segmentation run."""
    return SegmentationRun(spark, folder).executive_summary()


def rfm_segmentation_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole segmentation job on one labelling; stores every artefact."""
    run = SegmentationRun(spark, folder)
    root = new_run_dir(spark, "segmentation")
    run.features.write.parquet(os.path.join(root, "rfm_features"))
    run.labels.write.parquet(os.path.join(root, "labelled_customers"))
    summary = rfm.segment_summary(run.named)
    _write_csv(summary, os.path.join(root, "segment_summary_csv"))
    _write_csv(rfm.segment_export(run.named), os.path.join(root, "segment_export_csv"))
    run.executive_summary().write.parquet(os.path.join(root, "executive_summary"))
    summary.write.parquet(os.path.join(root, "segment_summary"))
    return spark.read.parquet(os.path.join(root, "segment_summary")).orderBy(
        F.col("revenue_contribution_pct").desc(), F.col("cluster_name").asc())
