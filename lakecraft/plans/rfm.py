"""RFM customer segmentation: recency, frequency and monetary value per
customer, k-means clusters on their z-scores, named segments and the
reports the marketing team uses.

Recency is computed per buyer *first name* and joined back by name, so
namesakes share the latest purchase date, as the marketing team's segment
definitions expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecraft.operators.quantiles import exact_quantiles
from lakecraft.plans.gold import GOLD_MART_CTES_SQL
from lakecraft.operators.stats import _long

FEATURES = ("recency", "frequency", "monetary")
Z_FEATURES = ("recency_z", "frequency_z", "monetary_z")
# Segment names in ranking order; positions past the list are the last name.
SEGMENT_NAMES = ("Champions", "Loyal Customers", "Potential Loyalists", "At Risk", "Lost Customers")
# Marketing priority of each segment.
SEGMENT_PRIORITY = {"Champions": 1, "Loyal Customers": 2, "Potential Loyalists": 3, "At Risk": 4,
                    "Lost Customers": 5}


def recency_input(enriched: DataFrame) -> DataFrame:
    """Sales with a buyer name and a positive price: the input of recency."""
    return enriched.where(F.col("customer_name").isNotNull() & (F.col("sale_price") > 0))


def customer_recency(enriched: DataFrame) -> DataFrame:
    """Days from each buyer name's last purchase to the latest sale date."""
    sales = recency_input(enriched)
    analysis_date = sales.agg(F.max("sale_date")).scalar()
    per_name = sales.groupBy("customer_name").agg(F.max("sale_date").alias("last_purchase"))
    return per_name.select("customer_name", "last_purchase",
                           F.datediff(analysis_date, F.col("last_purchase")).cast("int").alias("recency"),
                           analysis_date.alias("analysis_date"))


def spenders(clv: DataFrame) -> DataFrame:
    """Lifetime-value rows with an id and positive spend: the customers segmented."""
    return clv.where(F.col("customer_id").isNotNull() & (F.col("total_spent") > 0))


def rfm_features(clv: DataFrame, recency: DataFrame) -> DataFrame:
    """Recency (by first name), frequency and monetary value per spending customer."""
    # One row per distinct first name; AQE broadcasts it when its measured
    # size is small and splits skewed name partitions otherwise.
    names = recency.select(F.col("customer_name").alias("first_name"), "recency")
    joined = spenders(clv).join(names, "first_name", "inner")
    return (joined.where(F.col("recency").isNotNull() & (F.col("recency") >= 0)
                         & (F.col("total_transactions") > 0) & (F.col("total_spent") > 0))
            .select("customer_id", "first_name", "recency",
                    F.col("total_transactions").alias("frequency"),
                    F.col("total_spent").alias("monetary")))


def column_profile(clv_input: DataFrame, sales_input: DataFrame) -> DataFrame:
    """Distinct, NULL and row counts per column of both inputs; sale date range."""
    def profile(df: DataFrame, dataset: str, cols, dated=()):
        rows = []
        for c in cols:
            text = F.col(c).cast("string")
            rows.append(df.agg(
                F.count_distinct(text).alias("distinct_count"),
                F.count_if(F.col(c).isNull()).alias("null_count"),
                F.count(F.lit(1)).alias("row_count"),
                (F.date_format(F.min(c), "yyyy-MM-dd") if c in dated else F.lit(None).cast("string"))
                .alias("min_value"),
                (F.date_format(F.max(c), "yyyy-MM-dd") if c in dated else F.lit(None).cast("string"))
                .alias("max_value"),
            ).select(F.lit(dataset).alias("dataset"), F.lit(c).alias("column_name"), "*"))
        return rows
    parts = profile(clv_input, "clv", ["customer_id", "first_name", "total_spent", "total_transactions"]) + \
        profile(sales_input, "sales", ["customer_name", "sale_date", "sale_price"], dated=("sale_date",))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_features(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Cluster labels joined to the unscaled features by customer id."""
    return labels.select("customer_id", "cluster").join(features, "customer_id", "inner")


def cluster_profile(labelled: DataFrame) -> DataFrame:
    """Size, share and mean / median of each feature per cluster (rounded)."""
    sizes = labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(f).alias(f"{f}_mean") for f in FEATURES])
    total = labelled.agg(F.count(F.lit(1))).scalar()
    medians = _medians(labelled, ["cluster"])
    return (sizes.join(medians, "cluster", "left")
            .select(F.col("cluster").cast("int"), "customers",
                    F.round(F.lit(100.0) * F.col("customers") / total, 1).alias("share_pct"),
                    *[F.bround(F.col(f"{f}_{s}"), 2).alias(f"{f}_{s}")
                      for f in FEATURES for s in ("mean", "median")]))


def _medians(labelled: DataFrame, groups) -> DataFrame:
    long = _long(labelled, FEATURES, keep=groups)
    med = exact_quantiles(long, "value", [0.5], list(groups) + ["feature"])
    return med.groupBy(*groups).agg(*[
        F.max(F.when(F.col("feature") == f, F.col("quantile"))).alias(f"{f}_median") for f in FEATURES])


def name_segments(profile: DataFrame) -> DataFrame:
    """Rank clusters on their rounded means and name them by rank-sum position.

    The profile has one row per cluster, so the windows run over k rows.
    """
    def avg_rank(col: str, ascending: bool) -> F.Column:
        o = F.col(col).asc() if ascending else F.col(col).desc()
        ties = F.count(F.lit(1)).over(Window.partitionBy(col))
        return F.rank().over(Window.orderBy(o)) + (ties - 1) / 2.0

    ranked = (profile.withColumn("rank_recency", avg_rank("recency_mean", True).cast("double"))
                     .withColumn("rank_frequency", avg_rank("frequency_mean", False).cast("double"))
                     .withColumn("rank_monetary", avg_rank("monetary_mean", False).cast("double")))
    summed = ranked.withColumn("rank_sum", F.col("rank_recency") + F.col("rank_frequency")
                               + F.col("rank_monetary"))
    positioned = summed.withColumn("position", F.row_number().over(
        Window.orderBy(F.col("rank_sum").asc(), F.col("monetary_mean").desc(), F.col("cluster").asc())))
    names = F.array(*[F.lit(n) for n in SEGMENT_NAMES])
    name = F.element_at(names, F.least(F.col("position"), F.lit(len(SEGMENT_NAMES))))
    return positioned.select(F.col("cluster").cast("int"), "rank_recency", "rank_frequency", "rank_monetary",
                             "rank_sum", F.col("position").cast("int"), name.alias("cluster_name"))


def named(labelled: DataFrame, names: DataFrame) -> DataFrame:
    """Labelled customers with their segment name (names has k rows)."""
    return labelled.join(F.broadcast(names.select("cluster", "cluster_name")), "cluster", "inner")


def segment_comparison(named_df: DataFrame) -> DataFrame:
    return named_df.groupBy("cluster_name").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(f).alias(f"{f}_mean") for f in FEATURES])


def segment_radar(named_df: DataFrame) -> DataFrame:
    """Mean 0-100 score per feature and segment; recency inverted."""
    maxima = named_df.agg(F.struct(*[F.max(f).alias(f) for f in FEATURES]).alias("m")).scalar()

    def score(f: str) -> F.Column:
        top = maxima.getField(f)
        s = F.try_divide(F.lit(100.0) * F.col(f), top)
        s = F.when(top != 0, s)
        return (F.lit(100.0) - s) if f == "recency" else s

    scored = named_df.select("cluster_name", *[score(f).alias(f"{f}_score") for f in FEATURES])
    return scored.groupBy("cluster_name").agg(*[F.avg(f"{f}_score").alias(f"{f}_score") for f in FEATURES])


def segment_box_stats(named_df: DataFrame) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier counts per segment and feature."""
    long = _long(named_df, FEATURES, keep=["cluster_name"])
    qs = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["cluster_name", "feature"])
    quart = qs.groupBy("cluster_name", "feature").agg(
        *[F.max(F.when(F.col("q") == q, F.col("quantile"))).alias(n)
          for n, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))])
    fences = quart.withColumn("iqr", F.col("q3") - F.col("q1")) \
                  .withColumn("lo_fence", F.col("q1") - 1.5 * F.col("iqr")) \
                  .withColumn("hi_fence", F.col("q3") + 1.5 * F.col("iqr"))
    judged = long.where(F.col("value").isNotNull()).join(F.broadcast(fences), ["cluster_name", "feature"])
    whiskers = judged.groupBy("cluster_name", "feature").agg(
        F.min(F.when(F.col("value") >= F.col("lo_fence"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("hi_fence"), F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < F.col("lo_fence")) | (F.col("value") > F.col("hi_fence")))
        .alias("outliers"))
    return (quart.join(whiskers, ["cluster_name", "feature"])
            .select("cluster_name", "feature", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                    "outliers"))


def r2(c: F.Column) -> F.Column:
    """Round half to even to two decimals."""
    return F.bround(c, 2)


def segment_summary(named_df: DataFrame) -> DataFrame:
    """The saved segment table, ordered by revenue share (floats rounded half-even)."""
    total = named_df.agg(F.sum("monetary")).scalar()
    sizes = named_df.groupBy("cluster_name").agg(
        F.count(F.lit(1)).alias("customer_count"), *[F.avg(f).alias(f"{f}_mean") for f in FEATURES],
        F.sum("monetary").alias("monetary_sum"))
    medians = _medians(named_df, ["cluster_name"])
    return (sizes.join(medians, "cluster_name", "left")
            .select("cluster_name", "customer_count",
                    *[r2(F.col(f"{f}_{s}")).alias(f"{f}_{s}") for f in FEATURES for s in ("mean", "median")],
                    r2(F.col("monetary_sum")).alias("monetary_sum"),
                    r2(F.lit(100.0) * F.col("monetary_sum") / total).alias("revenue_contribution_pct"),
                    r2(F.col("monetary_sum") / F.col("customer_count")).alias("avg_customer_value"))
            .orderBy(F.col("revenue_contribution_pct").desc(), F.col("cluster_name").asc()))


def segment_pareto(summary: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Running customer and revenue shares; core segments reach the first 80% of revenue.

    The summary has one row per segment, so the windows run over a few rows.
    """
    order = Window.orderBy(F.col("revenue_contribution_pct").desc(), F.col("cluster_name").asc())
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    customers = F.sum("customer_count").over(Window.partitionBy())
    pct = F.lit(100.0) * F.col("customer_count") / customers
    return summary.select(
        "cluster_name", F.row_number().over(order).cast("int").alias("order_no"),
        pct.alias("customer_pct"),
        F.sum(pct).over(upto).alias("cum_customer_pct"),
        F.sum("revenue_contribution_pct").over(upto).alias("cum_revenue_pct"),
        (F.coalesce(F.sum("revenue_contribution_pct").over(before), F.lit(0.0)) <= threshold).alias("core"))


def segment_export(named_df: DataFrame) -> DataFrame:
    """Customer list with segment and action priority, in export order."""
    priority = F.create_map(*[x for n, p in SEGMENT_PRIORITY.items() for x in (F.lit(n), F.lit(p))])
    return (named_df.select("customer_id", "recency", "frequency", "monetary", F.col("cluster").cast("int"),
                            "cluster_name", priority[F.col("cluster_name")].cast("int").alias("segment_priority"))
            .orderBy("segment_priority", F.col("monetary").desc(), "customer_id"))


# Expected-result SQL (DuckDB dialect) of the deterministic segmentation inputs.
GOLD_RFM_CTES_SQL = GOLD_MART_CTES_SQL + """,
recency_input AS (SELECT * FROM g_enriched_sales WHERE customer_name IS NOT NULL AND sale_price > 0),
analysis AS (SELECT max(sale_date) AS d FROM recency_input),
recency AS (
  SELECT customer_name, max(sale_date) AS last_purchase,
         CAST(date_diff('day', max(sale_date), (SELECT d FROM analysis)) AS INTEGER) AS recency,
         (SELECT d FROM analysis) AS analysis_date
  FROM recency_input GROUP BY customer_name),
spenders AS (SELECT * FROM g_customer_lifetime_value WHERE customer_id IS NOT NULL AND total_spent > 0),
features AS (
  SELECT c.customer_id, c.first_name, r.recency, c.total_transactions AS frequency, c.total_spent AS monetary
  FROM spenders c JOIN recency r ON c.first_name = r.customer_name
  WHERE r.recency IS NOT NULL AND r.recency >= 0 AND c.total_transactions > 0 AND c.total_spent > 0)
"""

CUSTOMER_RECENCY_SQL = GOLD_RFM_CTES_SQL + "SELECT * FROM recency"

RFM_FEATURES_SQL = GOLD_RFM_CTES_SQL + "SELECT * FROM features"

RFM_DESCRIBE_SQL = GOLD_RFM_CTES_SQL + """,
long AS (SELECT 'recency' AS feature, CAST(recency AS DOUBLE) AS v FROM features
         UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM features
         UNION ALL SELECT 'monetary', monetary FROM features)
SELECT feature, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM long GROUP BY feature"""

RFM_STANDARDIZE_SQL = GOLD_RFM_CTES_SQL + """,
m AS (SELECT avg(recency) ar, stddev_pop(recency) sr, avg(frequency) af, stddev_pop(frequency) sf,
             avg(monetary) am, stddev_pop(monetary) sm FROM features)
SELECT customer_id,
       CASE WHEN sr > 0 THEN (recency - ar) / sr ELSE 0.0 END AS recency_z,
       CASE WHEN sf > 0 THEN (frequency - af) / sf ELSE 0.0 END AS frequency_z,
       CASE WHEN sm > 0 THEN (monetary - am) / sm ELSE 0.0 END AS monetary_z
FROM features, m"""

RFM_COLUMN_PROFILE_SQL = GOLD_RFM_CTES_SQL + """
SELECT 'clv' AS dataset, 'customer_id' AS column_name, count(DISTINCT customer_id) AS distinct_count,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(*) AS row_count,
       NULL AS min_value, NULL AS max_value FROM spenders
UNION ALL SELECT 'clv', 'first_name', count(DISTINCT first_name), count(*) FILTER (WHERE first_name IS NULL),
       count(*), NULL, NULL FROM spenders
UNION ALL SELECT 'clv', 'total_spent', count(DISTINCT total_spent), count(*) FILTER (WHERE total_spent IS NULL),
       count(*), NULL, NULL FROM spenders
UNION ALL SELECT 'clv', 'total_transactions', count(DISTINCT total_transactions),
       count(*) FILTER (WHERE total_transactions IS NULL), count(*), NULL, NULL FROM spenders
UNION ALL SELECT 'sales', 'customer_name', count(DISTINCT customer_name),
       count(*) FILTER (WHERE customer_name IS NULL), count(*), NULL, NULL FROM recency_input
UNION ALL SELECT 'sales', 'sale_date', count(DISTINCT sale_date), count(*) FILTER (WHERE sale_date IS NULL),
       count(*), strftime(min(sale_date), '%Y-%m-%d'), strftime(max(sale_date), '%Y-%m-%d') FROM recency_input
UNION ALL SELECT 'sales', 'sale_price', count(DISTINCT sale_price), count(*) FILTER (WHERE sale_price IS NULL),
       count(*), NULL, NULL FROM recency_input"""
