"""K-means segmentation and cluster-quality scores on Spark.

One k is fitted by MLlib's distributed k-means (several seeded starts, the lowest
cost wins).  To compare many k, ``fit_each_k`` moves all starts of all k together,
one Spark job per step.  Then Lloyd steps run until no label changes, so every
point ends nearest to its own cluster's mean.  Only centres and their sums ever
reach the driver.

Silhouette needs, for every anchor point, its mean distance to each
cluster.  Anchors and points are packed into a few large rows, and each pair of
rows is one pandas task that reduces its distances to one sum per anchor and
cluster.  So no pair of points is ever emitted as a row, and what is shuffled
grows with the points, not with their pairs.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARALLEL_STARTS = 10
# Anchors per task, and points that a task holds in memory at once.
SILHOUETTE_BLOCK_ROWS = 2048
SILHOUETTE_POINT_ROWS = 500_000
# Fewest tasks that share the pairs of blocks, if there are as many pairs.
SILHOUETTE_TASKS = 200
ANCHOR_SAMPLE = 10_000
# Distances computed at once: few enough to stay in a processor's cache.
TILE_ANCHORS, TILE_POINTS = 32, 2048


def _sq_dist(cols: Sequence[str], centre: Sequence[float]) -> Column:
    return sum(((F.col(c) - F.lit(float(x))) ** 2 for c, x in zip(cols, centre)), F.lit(0.0))


def nearest_centre(df: DataFrame, cols: Sequence[str], centres: list[list[float]], out: str) -> DataFrame:
    """Label each row with the index of its nearest centre (ties to the lower index)."""
    dists = F.array(*[_sq_dist(cols, c) for c in centres])
    return df.withColumn(out, (F.array_position(dists, F.array_min(dists)) - 1).cast("int"))


def _centres(labelled: DataFrame, cols: Sequence[str], label: str, k: int) -> list[list[float] | None]:
    rows = labelled.groupBy(label).agg(*[F.avg(c).alias(c) for c in cols]).collect()
    found = {r[label]: [float(r[c]) for c in cols] for r in rows}
    return [found.get(i) for i in range(k)]


def fit_kmeans(points: DataFrame, cols: Sequence[str], k: int = 5, seed: int = 42, n_init: int = 10,
               max_iter: int = 300) -> list[list[float]]:
    """Best of ``n_init`` seeded MLlib k-means fits, polished to a converged partition.

    ``points`` should be checkpointed or cached by the caller: every start
    and every polishing step scans it.  Without points all centres are zero.
    """
    if points.isEmpty():
        return [[0.0] * len(cols)] * k
    # One cached copy of the vectors serves every start; an unpersisted input
    # would make each concurrent fit cache its own copy.
    vectors = (VectorAssembler(inputCols=list(cols), outputCol="_features").transform(points)
               .persist(StorageLevel.MEMORY_AND_DISK))

    def one_start(start: int) -> tuple[float, int, list[list[float]]]:
        model = KMeans(k=k, seed=seed + start, maxIter=max_iter, tol=1e-4,
                       featuresCol="_features", predictionCol="_cluster").fit(vectors)
        return model.summary.trainingCost, start, [list(map(float, c)) for c in model.clusterCenters()]

    # Starts are independent Spark jobs; submitting them from a few threads
    # keeps the cluster busy while each fit waits on its own iterations.
    try:
        with ThreadPoolExecutor(max_workers=min(n_init, PARALLEL_STARTS)) as pool:
            fits = list(pool.map(one_start, range(n_init)))
    finally:
        vectors.unpersist()
    _, _, best = min(fits, key=lambda f: (f[0], f[1]))
    return polish(points, cols, best)


def fit_each_k(points: DataFrame, cols: Sequence[str], ks: Sequence[int], seed: int = 42, n_init: int = 10,
               max_iter: int = 300) -> list[list[list[float]]]:
    """For each of ``ks``, the centres of the best of ``n_init`` seeded fits.

    ``points`` should be checkpointed or cached by the caller.  Without points
    all centres are zero.
    """
    if not ks or points.isEmpty():
        return [[[0.0] * len(cols)] * k for k in ks]
    cols, starts = list(cols), [(k, number) for k in ks for number in range(n_init)]
    cached = points.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits, costs = lloyd(cached, cols, first_centres(cached, cols, [(k, seed + number) for k, number in starts]), 1e-4, max_iter)
        best = [min((costs[i], i) for i, start in enumerate(starts) if start[0] == k)[1] for k in ks]
        settled, _ = lloyd(cached, cols, [fits[i] for i in best], 1e-9)
        return [polish(cached, cols, centres.tolist()) for centres in settled]
    finally:
        cached.unpersist()


def first_centres(points: DataFrame, cols: list[str], starts: Sequence[tuple[int, int]]) -> list[np.ndarray]:
    """k-means++ centres for each start (its k and seed), with one Spark job per centre for all starts.

    A point is drawn in proportion to its squared distance to the centres so
    far: each point waits an exponential time at that rate, and the first one wins.
    """
    schema = "start int, wait double, place array<double>"
    centres = {i: np.empty((0, len(cols))) for i in range(len(starts))}
    for number in range(max(k for k, _ in starts)):
        growing = {i: (starts[i][1], centres[i]) for i in centres if number < starts[i][0]}

        def draw(batches: Iterator[pd.DataFrame], growing=growing, number=number) -> Iterator[pd.DataFrame]:
            task = TaskContext.get().partitionId()
            random = {i: np.random.default_rng([seed, number, task]) for i, (seed, _) in growing.items()}
            for batch in batches:
                x, drawn = batch[cols].to_numpy(float), []
                for i, (_, known) in growing.items() if len(x) else ():
                    rate = np.min([((x - c) ** 2).sum(axis=1) for c in known], axis=0) if len(known) else np.ones(len(x))
                    wait = np.where(rate > 0, random[i].exponential(size=len(x)) / np.where(rate > 0, rate, 1), np.inf)
                    drawn.append((i, wait.min(), x[wait.argmin()]))
                yield pd.DataFrame(drawn, columns=["start", "wait", "place"])

        firsts = points.mapInPandas(draw, schema).groupBy("start").agg(F.min_by("place", F.struct("wait", "place")).alias("place"))
        for row in firsts.collect():
            centres[row["start"]] = np.vstack([centres[row["start"]], row["place"]])
    return list(centres.values())


def _cluster_sums(cols: list[str], fits: dict[int, np.ndarray]):
    """pandas function: size, cost and sums of each cluster of each fit, over one task's points."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {fit: np.zeros((len(cols) + 2, len(centres))) for fit, centres in fits.items()}
        for batch in batches:
            x = batch[cols].to_numpy(float).T
            for fit, centres in fits.items():
                squares = sum((x[d] - centres[:, d, None]) ** 2 for d in range(len(cols)))
                nearest = squares.argmin(axis=0)
                for place, weights in enumerate([None, squares.min(axis=0), *x]):
                    totals[fit][place] += np.bincount(nearest, weights, len(centres))
        yield pd.DataFrame({"fit": list(totals), "sums": [total.ravel() for total in totals.values()]})
    return run


def lloyd(points: DataFrame, cols: list[str], centres: list[np.ndarray], tol: float,
          max_iter: int | None = None) -> tuple[list[np.ndarray], list[float]]:
    """Lloyd steps for several sets of centres at once, each until no centre moves by more than ``tol``.

    Returns the centres and the total squared distance of each set.  One Spark
    job serves one step of all sets; each task returns a few sums per cluster.
    An empty cluster keeps its centre.
    """
    centres, costs = list(centres), [math.inf] * len(centres)
    moving, step = set(range(len(centres))), 0
    while moving and (max_iter is None or step < max_iter):
        parts = points.mapInPandas(_cluster_sums(cols, {i: centres[i] for i in moving}), "fit int, sums array<double>").toPandas()
        for fit, rows in parts.groupby("fit"):
            size, cost, *sums = np.sum(rows["sums"].tolist(), axis=0).reshape(len(cols) + 2, -1)
            means = np.where(size > 0, sums / np.maximum(size, 1), centres[fit].T).T
            if np.sqrt(((means - centres[fit]) ** 2).sum(axis=1)).max() <= tol:
                moving.discard(fit)
            centres[fit], costs[fit] = means, float(cost.sum())
        step += 1
    return centres, costs


def polish(points: DataFrame, cols: Sequence[str], centres: list[list[float]]) -> list[list[float]]:
    """Lloyd steps until the labels, and with them the centres, stop changing.

    Every step lowers the total distance, so this ends without a limit.

    An emptied cluster is re-seeded with the point farthest from any centre,
    so k clusters stay non-empty while there are k distinct points.
    """
    k = len(centres)
    while True:
        labelled = nearest_centre(points, cols, centres, "_c")
        means = _centres(labelled, cols, "_c", k)
        if any(m is None for m in means):
            far = (labelled.withColumn("_d", F.array_min(F.array(*[_sq_dist(cols, c) for c in centres])))
                   .orderBy(F.col("_d").desc()).limit(k).collect())
            fill = iter([[float(r[c]) for c in cols] for r in far])
            means = [m if m is not None else next(fill) for m in means]
        moved = max(max(abs(a - b) for a, b in zip(m, c)) for m, c in zip(means, centres))
        centres = means
        if moved < 1e-9:
            return centres


def label_by(points: DataFrame, cols: Sequence[str], centres: list[list[float]],
             order_col: str) -> DataFrame:
    """Assign clusters, numbered by ascending mean of ``order_col`` of each cluster."""
    idx = cols.index(order_col)
    ranking = sorted(range(len(centres)), key=lambda i: (centres[i][idx], i))
    renumber = F.create_map(*[x for new, old in enumerate(ranking) for x in (F.lit(old), F.lit(new))])
    return nearest_centre(points, cols, centres, "_raw").withColumn("cluster", renumber[F.col("_raw")]).drop("_raw")


def inertia(labelled: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sum of squared distances of points to their cluster mean (one row)."""
    means = labelled.groupBy("cluster").agg(*[F.avg(c).alias(f"_m_{c}") for c in cols])
    joined = labelled.join(F.broadcast(means), "cluster")
    return joined.agg(F.sum(sum(((F.col(c) - F.col(f"_m_{c}")) ** 2 for c in cols), F.lit(0.0)))
                      .alias("inertia"))


def davies_bouldin(labelled: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Davies-Bouldin index over the non-empty clusters (NULL with fewer than two).

    Per-cluster means and spreads form a k-row table; the pairwise ratios
    are computed against that table packed into one array, so nothing larger
    than k rows is combined.
    """
    means = labelled.groupBy("cluster").agg(*[F.avg(c).alias(f"_m_{c}") for c in cols])
    dist = F.sqrt(sum(((F.col(c) - F.col(f"_m_{c}")) ** 2 for c in cols), F.lit(0.0)))
    spread = (labelled.join(F.broadcast(means), "cluster")
              .groupBy("cluster", *[f"_m_{c}" for c in cols]).agg(F.avg(dist).alias("s")))
    packed = spread.agg(F.collect_list(F.struct("cluster", "s", *[f"_m_{c}" for c in cols])).alias("all"))
    others = packed.scalar()

    def ratio(o: Column) -> Column:
        d = F.sqrt(sum(((o[f"_m_{c}"] - F.col(f"_m_{c}")) ** 2 for c in cols), F.lit(0.0)))
        return F.when((o["cluster"] != F.col("cluster")) & (d > 0), (F.col("s") + o["s"]) / d)

    worst = F.array_max(F.filter(F.transform(F.col("_others"), ratio), lambda r: r.isNotNull()))
    per_cluster = spread.withColumn("_others", others).select("cluster", worst.alias("r"))
    return per_cluster.agg(F.count(F.lit(1)).cast("int").alias("clusters"),
                           F.when(F.count(F.lit(1)) >= 2, F.avg("r")).alias("davies_bouldin"))


def _packed(rows: DataFrame, id_col: str, columns: dict[str, Column], blocks: int, prefix: str) -> DataFrame:
    """``rows`` dealt into ``blocks`` by id, each block one row with an array per column, stored for rereading."""
    names = [f"{prefix}{name}" for name in columns]
    plain = rows.select(*[c.alias(name) for name, c in zip(names, columns.values())], F.col(id_col).alias("_dealt_by"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [batch for batch in batches if len(batch)]
        if parts:
            block = pd.concat(parts)
            yield pd.DataFrame({name: [block[name].to_numpy()] for name in names})

    schema = ", ".join(f"{f.name} array<{f.dataType.simpleString()}>" for f in plain.schema if f.name in names)
    return plain.repartition(blocks, "_dealt_by").mapInPandas(pack, schema).checkpoint()


def _pair_sums(cols: list[str], labels: list[str], clusters: list[tuple[str, int]]):
    """pandas function: per anchor, its distance sum to each of ``clusters`` (label column and number)."""
    def distance_sums(anchors: np.ndarray, points: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
        """Summed distance of each anchor to the points of each group (both given as dimension x row)."""
        order = np.argsort(groups, kind="stable")
        points, groups = points[:, order], groups[order]
        sums = np.zeros((anchors.shape[1], n_groups))
        for at in range(0, len(groups), TILE_POINTS):
            tile = points[:, at:at + TILE_POINTS]
            present, first = np.unique(groups[at:at + TILE_POINTS], return_index=True)
            for lo in range(0, len(sums), TILE_ANCHORS):
                some = anchors[:, lo:lo + TILE_ANCHORS, None]
                total = tile[0] - some[0]
                total *= total
                for d in range(1, len(tile)):
                    gap = tile[d] - some[d]
                    gap *= gap
                    total += gap
                np.sqrt(total, out=total)
                sums[lo:lo + TILE_ANCHORS, present] += np.add.reduceat(total, first, axis=1)
        return sums

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, pair in batch.iterrows():
                # Points with equal labels throughout are summed once for all labellings.
                kinds, groups = np.unique(np.stack([pair[f"p_{c}"] for c in labels]), axis=1, return_inverse=True)
                sums = distance_sums(np.stack([pair[f"a_{c}"] for c in cols]), np.stack([pair[f"p_{c}"] for c in cols]),
                                     groups.ravel(), kinds.shape[1])
                yield pd.DataFrame({"id": pair["a_id"], **{c: pair[f"a_{c}"] for c in labels},
                                    **{f"s{i}": sums[:, kinds[labels.index(c)] == n].sum(axis=1) for i, (c, n) in enumerate(clusters)}})
    return run


def silhouette_of_anchors(labelled: DataFrame, anchors: DataFrame, id_col: str, cols: Sequence[str],
                          anchor_blocks: int, point_blocks: int, labels: Sequence[str] = ("cluster",)) -> DataFrame:
    """Silhouette of each anchor against all labelled points, for each of the label columns.

    Returns the id, the label columns and ``silhouette_<label>`` for each.  Work
    is anchors x points; a task holds one pair of blocks at a time.
    """
    cols, labels = list(cols), list(labels)
    sizes = Counter()
    for row in labelled.groupBy(*labels).count().collect():
        sizes.update({(c, row[c]): row["count"] for c in labels})
    clusters = sorted(sizes)
    place = {c: F.col(c).cast("double") for c in cols} | {c: F.col(c).cast("int") for c in labels}
    a = _packed(anchors, id_col, {"id": F.col(id_col).cast("long")} | place, anchor_blocks, "a_")
    p = _packed(labelled, id_col, place, point_blocks, "p_")
    # Each pair of partitions is a task that reads both from the checkpoint, so nothing is copied in a shuffle.
    pairs = a.join(p.hint("shuffle_replicate_nl"))
    parts = pairs.mapInPandas(_pair_sums(cols, labels, clusters), ", ".join(
        ["id long", *[f"{c} int" for c in labels], *[f"s{i} double" for i in range(len(clusters))]]))
    # One task takes an anchor block through all point blocks, so its sums are added up before they are shuffled.
    parts = parts.coalesce(max(anchor_blocks, SILHOUETTE_TASKS))
    sums = parts.groupBy("id", *labels).agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(len(clusters))])

    def silhouette(label: str) -> Column:
        of = [(n, F.col(f"s{i}"), sizes[c, n]) for i, (c, n) in enumerate(clusters) if c == label]
        own = F.array_max(F.array(*[F.when(F.col(label) == n, s / (size - 1)) for n, s, size in of if size > 1], F.lit(None)))
        other = F.array_min(F.array(*[F.when(F.col(label) != n, s / size) for n, s, size in of], F.lit(None)))
        widest = F.greatest(own, other)
        return F.when(own.isNull() | other.isNull() | (widest == 0), 0.0).otherwise((other - own) / widest)

    return sums.select(F.col("id").alias(id_col), *labels, *[silhouette(c).alias(f"silhouette_{c}") for c in labels])


def _blocks(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def silhouettes_exact(labelled: DataFrame, id_col: str, cols: Sequence[str], labels: Sequence[str],
                      block_rows: int = SILHOUETTE_BLOCK_ROWS, point_rows: int = SILHOUETTE_POINT_ROWS) -> DataFrame:
    """Silhouettes of every point under several labellings, from one pass over the distances."""
    n = labelled.count()
    return silhouette_of_anchors(labelled, labelled, id_col, cols, _blocks(n, block_rows), _blocks(n, point_rows), labels)


def silhouette_exact(labelled: DataFrame, id_col: str, cols: Sequence[str],
                     block_rows: int = SILHOUETTE_BLOCK_ROWS, point_rows: int = SILHOUETTE_POINT_ROWS) -> DataFrame:
    """Silhouette of every point (quadratic work; see ``silhouette_estimate``)."""
    return (silhouettes_exact(labelled, id_col, cols, ["cluster"], block_rows, point_rows)
            .withColumnRenamed("silhouette_cluster", "silhouette"))


def silhouette_estimate(labelled: DataFrame, id_col: str, cols: Sequence[str],
                        anchors: int = ANCHOR_SAMPLE, block_rows: int = SILHOUETTE_BLOCK_ROWS) -> DataFrame:
    """Mean silhouette over up to ``anchors`` points chosen by a hash of the id.

    The anchors are the points with the smallest id hashes (a per-task
    top-n, no full sort); every point is still compared with every anchor,
    so each anchor's score is exact and only the mean is estimated.
    """
    n = labelled.count()
    chosen = labelled if n <= anchors else (
        labelled.withColumn("_h", F.xxhash64(id_col)).orderBy("_h", id_col).limit(anchors).drop("_h"))
    scores = silhouette_of_anchors(labelled, chosen, id_col, cols, _blocks(min(n, anchors), block_rows),
                                   _blocks(n, SILHOUETTE_POINT_ROWS))
    return scores.agg(F.count(F.lit(1)).alias("anchors"), F.avg("silhouette_cluster").alias("mean_silhouette"))
