"""Segmentation statistics against numpy on the same rows, plus the laws the
clustering must keep."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from lakecraft.jobs import segmentation as jobs
from lakecraft.operators import stats
from lakecraft.operators.quantiles import exact_quantiles
from lakecraft.plans import clustering, rfm


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(7)
    rows = []
    for g, n in enumerate([1, 2, 3, 500, 3000]):
        for _ in range(n):
            # group 4 is dominated by one repeated value, like a hot key
            v = rnd.choice([1.0, 1.0, 1.0, rnd.uniform(0, 9)]) if g == 4 else rnd.uniform(-5, 5)
            rows.append((g, v))
    rows += [(9, None), (3, None)]
    df = spark.createDataFrame(rows, "g int, x double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    for small in (0, 1_000_000):  # force the range-sliced path, then the small-input path
        got = {(r.g, r.q): r.quantile for r in
               exact_quantiles(df, "x", qs, ["g"], slices=16, small_distinct=small).collect()}
        assert 9 not in {g for g, _ in got}
        for g in range(5):
            vals = np.array([v for gg, v in rows if gg == g and v is not None])
            for q in qs:
                assert got[(g, q)] == pytest.approx(np.quantile(vals, q), abs=1e-12)


def test_describe_histogram_correlation_standardize(spark):
    rnd = random.Random(3)
    data = [(i, rnd.randint(0, 400), rnd.randint(1, 9), rnd.uniform(1e4, 1e6)) for i in range(400)]
    df = spark.createDataFrame(data, "customer_id long, recency int, frequency long, monetary double")
    arr = np.array([d[1:] for d in data], dtype=float)
    desc = {r.feature: r for r in stats.describe(df, rfm.FEATURES).collect()}
    for j, f in enumerate(rfm.FEATURES):
        col = arr[:, j]
        r = desc[f]
        assert r["count"] == len(col)
        assert r.mean == pytest.approx(col.mean())
        assert r.std == pytest.approx(col.std(ddof=1))
        assert (r.p25, r.p50, r.p75) == pytest.approx(tuple(np.quantile(col, [0.25, 0.5, 0.75])))
    hist = stats.histogram(df, rfm.FEATURES, 50).collect()
    for j, f in enumerate(rfm.FEATURES):
        counts, _ = np.histogram(arr[:, j], bins=50)
        mine = sorted((r.bin, r["count"]) for r in hist if r.feature == f)
        assert [c for _, c in mine] == list(counts)
    corr = {(r.feature_a, r.feature_b): r.corr for r in stats.correlation_matrix(df, rfm.FEATURES).collect()}
    expected = np.corrcoef(arr.T)
    for a, fa in enumerate(rfm.FEATURES):
        for b, fb in enumerate(rfm.FEATURES):
            assert corr[(fa, fb)] == pytest.approx(expected[a, b])
    z = np.array([[r.recency_z, r.frequency_z, r.monetary_z]
                  for r in stats.standardize(df, rfm.FEATURES, ["customer_id"]).orderBy("customer_id").collect()])
    assert z == pytest.approx((arr - arr.mean(axis=0)) / arr.std(axis=0))


def test_histogram_of_a_constant_column_has_one_bin(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "customer_id long, recency double")
    rows = stats.histogram(df, ["recency"], 50).collect()
    assert [(r.bin, r.lower, r.upper, r["count"]) for r in rows] == [(1, 5.0, 5.0, 2)]


def _blobs(n_per=60, seed=1):
    rnd = random.Random(seed)
    centres = [(0, 0, 0), (6, 0, 0), (0, 6, 0), (0, 0, 6), (6, 6, 6)]
    pts = []
    for c in centres:
        for _ in range(n_per):
            pts.append(tuple(x + rnd.gauss(0, 0.5) for x in c))
    return pts


def _brute_silhouette(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = np.zeros(len(x))
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out[i] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    return out


def test_kmeans_silhouette_and_davies_bouldin(spark):
    pts = _blobs()
    cols = list(rfm.Z_FEATURES)
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pts)], "customer_id long, recency_z double, "
                               "frequency_z double, monetary_z double").checkpoint()
    centres = clustering.fit_kmeans(df, cols, k=5, seed=42, n_init=3, max_iter=100)
    labelled = clustering.label_by(df, cols, centres, "monetary_z").checkpoint()
    rows = labelled.orderBy("customer_id").collect()
    x = np.array([[r[c] for c in cols] for r in rows])
    labels = np.array([r.cluster for r in rows])
    # law: every cluster non-empty, numbered by mean monetary_z, and converged
    assert sorted(set(labels)) == [0, 1, 2, 3, 4]
    means = np.array([x[labels == c].mean(axis=0) for c in range(5)])
    assert list(np.argsort(means[:, 2], kind="stable")) == [0, 1, 2, 3, 4]
    dists = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = dists[np.arange(len(x)), labels]
    assert np.all(own <= dists.min(axis=1) * (1 + 1e-6) + 1e-12)
    # silhouette: blocked Spark version equals the quadratic definition
    exact = {r.customer_id: r.silhouette
             for r in clustering.silhouette_exact(labelled, "customer_id", cols, block_rows=64).collect()}
    brute = _brute_silhouette(x, labels)
    assert [exact[r.customer_id] for r in rows] == pytest.approx(list(brute), abs=1e-9)
    est = clustering.silhouette_estimate(labelled, "customer_id", cols, anchors=100, block_rows=64).first()
    assert est.anchors == 100 and abs(est.mean_silhouette - brute.mean()) < 0.05
    full = clustering.silhouette_estimate(labelled, "customer_id", cols, anchors=10_000).first()
    assert full.anchors == len(pts) and full.mean_silhouette == pytest.approx(brute.mean())
    # Davies-Bouldin against its definition
    s = np.array([np.sqrt(((x[labels == c] - means[c]) ** 2).sum(axis=1)).mean() for c in range(5)])
    r = [max((s[i] + s[j]) / np.linalg.norm(means[i] - means[j]) for j in range(5) if j != i) for i in range(5)]
    db = clustering.davies_bouldin(labelled, cols).first()
    assert db.clusters == 5 and db.davies_bouldin == pytest.approx(float(np.mean(r)))
    inertia = clustering.inertia(labelled, cols).first().inertia
    assert inertia == pytest.approx(float(own.sum()))


def test_fits_of_several_k_share_their_steps(spark, monkeypatch):
    cols = list(rfm.Z_FEATURES)
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(_blobs())], "customer_id long, recency_z double, "
                               "frequency_z double, monetary_z double").checkpoint()
    calls, lloyd = [], clustering.lloyd
    monkeypatch.setattr(clustering, "lloyd", lambda *args: (calls.append(len(args[2])), lloyd(*args))[1])
    two, five = clustering.fit_each_k(df, cols, [2, 5], n_init=4)
    assert calls == [8, 2]  # all starts together, then the best of each k
    assert len(two) == 2
    assert np.array(sorted(five)) == pytest.approx(np.array(sorted(clustering.fit_kmeans(df, cols, 5, n_init=4))))


def test_silhouette_copies_no_customer(spark):
    pts, cols = _blobs(40), list(rfm.Z_FEATURES)
    df = spark.createDataFrame([(i, *p, i // 40) for i, p in enumerate(pts)], "customer_id long, recency_z double, "
                               "frequency_z double, monetary_z double, cluster int").checkpoint()
    scores = clustering.silhouette_exact(df, "customer_id", cols, block_rows=30)
    plan = scores._jdf.queryExecution().toString()
    assert "explode" not in plan and "CartesianProduct" in plan
    # The same scores when the points of an anchor are spread over several tasks.
    spread = clustering.silhouette_exact(df, "customer_id", cols, block_rows=30, point_rows=50)
    brute = _brute_silhouette(np.array(pts), np.arange(200) // 40)
    for found in (scores, spread):
        assert [r.silhouette for r in found.orderBy("customer_id").collect()] == pytest.approx(list(brute), abs=1e-9)


def test_silhouette_sums_of_an_anchor_are_added_up_in_its_task(spark, monkeypatch):
    monkeypatch.setattr(clustering, "SILHOUETTE_TASKS", 1)
    pts, cols = _blobs(40), list(rfm.Z_FEATURES)
    df = spark.createDataFrame([(i, *p, i // 40) for i, p in enumerate(pts)], "customer_id long, recency_z double, "
                               "frequency_z double, monetary_z double, cluster int").checkpoint()
    scores = clustering.silhouette_exact(df, "customer_id", cols, block_rows=30, point_rows=50)
    assert "Coalesce 7" in scores._jdf.queryExecution().toString()  # 7 anchor blocks, each with 4 point blocks
    brute = _brute_silhouette(np.array(pts), np.arange(200) // 40)
    assert [r.silhouette for r in scores.orderBy("customer_id").collect()] == pytest.approx(list(brute), abs=1e-9)


def test_silhouette_of_a_singleton_is_zero(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0, 0.0, 0), (2, 5.0, 0.0, 0.0, 1), (3, 5.1, 0.0, 0.0, 1)],
                               "customer_id long, recency_z double, frequency_z double, monetary_z double, "
                               "cluster int")
    got = {r.customer_id: r.silhouette for r in clustering.silhouette_exact(
        df, "customer_id", list(rfm.Z_FEATURES)).collect()}
    assert got[1] == 0.0 and got[2] > 0.9


def test_segment_names_follow_rank_sums_and_pareto_stops_at_four_fifths(spark):
    # Made up for the test: cluster k is the k-th best on all three means.
    profile = spark.createDataFrame([(k, 10, 10.0 * (k + 1), 9.0 - k, 900.0 - 100 * k) for k in range(5)],
                                    "cluster int, customers long, recency_mean double, frequency_mean double, monetary_mean double")
    names = {r.cluster: (r.rank_sum, r.cluster_name) for r in rfm.name_segments(profile).collect()}
    assert names == {0: (3.0, "Champions"), 1: (6.0, "Loyal Customers"), 2: (9.0, "Potential Loyalists"),
                     3: (12.0, "At Risk"), 4: (15.0, "Lost Customers")}
    summary = spark.createDataFrame([("a", 5, 50.0), ("b", 5, 25.0), ("c", 5, 15.0), ("d", 5, 10.0)],
                                    "cluster_name string, customer_count long, revenue_contribution_pct double")
    pareto = {r.cluster_name: r for r in rfm.segment_pareto(summary).collect()}
    assert [n for n, r in sorted(pareto.items(), key=lambda kv: kv[1].order_no) if r.core] == ["a", "b", "c"]
    assert pareto["d"].cum_revenue_pct == pytest.approx(100.0)


def test_tied_means_share_the_average_rank(spark):
    profile = spark.createDataFrame([(0, 10.0, 2.0, 5.0), (1, 10.0, 2.0, 7.0), (2, 30.0, 1.0, 1.0)],
                                    "cluster int, recency_mean double, frequency_mean double, monetary_mean double")
    got = {r.cluster: (r.rank_recency, r.rank_frequency, r.position) for r in rfm.name_segments(profile).collect()}
    assert got == {0: (1.5, 1.5, 2), 1: (1.5, 1.5, 1), 2: (3.0, 3.0, 3)}


def test_segmentation_run_laws(spark, folder_small):
    run = jobs.SegmentationRun(spark, folder_small)
    features = run.features.count()
    summary = rfm.segment_summary(run.named).collect()
    assert sum(r.customer_count for r in summary) == features
    assert abs(sum(r.revenue_contribution_pct for r in summary) - 100) < 0.05
    assert {r.cluster_name for r in summary} <= set(rfm.SEGMENT_NAMES)
    shares = [r.revenue_contribution_pct for r in summary]
    assert shares == sorted(shares, reverse=True)
    export = rfm.segment_export(run.named).collect()
    keys = [(r.segment_priority, -r.monetary, r.customer_id) for r in export]
    assert keys == sorted(keys) and len(export) == features
    summary_row = run.executive_summary().first()
    assert summary_row.total_customers == features and not math.isnan(summary_row.silhouette)


def test_k_sweep_reports_every_k_once(spark, folder_tiny):
    rows = {r.k: r for r in jobs.kmeans_k_sweep(spark, folder_tiny).collect()}
    assert sorted(rows) == list(jobs.SWEEP_KS)
    assert sum(r.best_by_silhouette for r in rows.values()) == 1
    assert sum(r.best_by_davies_bouldin for r in rows.values()) == 1
    best = max(rows.values(), key=lambda r: (r.silhouette, -r.k))
    assert best.best_by_silhouette
    inertias = [rows[k].inertia for k in sorted(rows)]
    assert all(i >= 0 for i in inertias) and inertias[-1] <= inertias[0]


def test_k_sweep_scores_all_customers(spark, folder_tiny, monkeypatch):
    monkeypatch.setattr(jobs, "SWEEP_KS", [5])
    monkeypatch.setattr(clustering.silhouette_estimate, "__defaults__", (5, clustering.SILHOUETTE_BLOCK_ROWS))
    exact = jobs.cluster_silhouette(spark, folder_tiny).agg({"silhouette": "avg"}).first()[0]
    assert jobs.kmeans_k_sweep(spark, folder_tiny).first().silhouette == pytest.approx(exact)
