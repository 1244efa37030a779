"""K-means over integer vectors that rescans only vectors which may have moved.

A vector stays with its centroid while it lies closer to it than to any other.
The gap between these two distances shrinks by no more than its own centroid
and the fastest of the others have moved.  Vectors are packed in blocks; for
each centroid a block keeps a heap of its vectors' gaps, counted from the
movement so far.  A round pops the vectors whose gap is used up, measures them
exactly against all centroids and pushes them back; it never touches the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecraft.llm.storage import durable

# Components beyond this would overflow a squared distance in 64 bits.
LARGEST = 2**26
# Share of a distance by which its rounded root may be wrong, generously.
ROUNDING = 1e-9
STATE = "keys array<{key}>, vectors binary, kind string, members binary, gaps binary, sizes array<int>, sums array<long>"


def whole_vectors(rows: DataFrame, vector: str, dims: int, scale: int) -> DataFrame:
    """``rows`` whose ``vector`` has ``dims`` finite components, each as floor(scale * component)."""
    usable = (F.size(vector) == dims) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(usable).withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to every centroid, exact."""
    return ((vectors ** 2).sum(axis=1)[:, None] - 2 * (vectors @ centroids.T)) + (centroids ** 2).sum(axis=1)


@dataclass
class Block:
    """Some vectors with a heap of (gap, vector number) and the sums of each centroid's vectors."""

    keys: pa.Array
    vectors: np.ndarray
    heaps: list[list[tuple[float, int]]]
    sums: np.ndarray

    @classmethod
    def new(cls, keys: pa.Array, vectors: np.ndarray, k: int) -> Block:
        """All vectors start with the first centroid and no gap."""
        sums = np.zeros((k, vectors.shape[1] + 1), np.int64)
        sums[0] = [*vectors.sum(axis=0), len(vectors)]
        return cls(keys, vectors, [[(-math.inf, i) for i in range(len(vectors))], *[[] for _ in range(k - 1)]], sums)

    @classmethod
    def read(cls, row: dict, k: int) -> Block:
        vectors = np.frombuffer(row["vectors"], row["kind"]).astype(np.int64).reshape(len(row["keys"]), -1)
        members, gaps = np.frombuffer(row["members"], np.int32).tolist(), np.frombuffer(row["gaps"]).tolist()
        ends = np.cumsum(row["sizes"]).tolist()
        heaps = [list(zip(gaps[a:b], members[a:b])) for a, b in zip([0, *ends], ends)]
        return cls(row["keys"], vectors, heaps, np.array(row["sums"], np.int64).reshape(k, -1))

    def row(self) -> dict:
        kind = np.min_scalar_type(-1 - int(np.abs(self.vectors).max(initial=0)))  # smallest signed type that holds all
        entries = [entry for heap in self.heaps for entry in heap]
        return {"keys": self.keys, "vectors": self.vectors.astype(kind).tobytes(), "kind": kind.str,
                "members": np.array([i for _, i in entries], np.int32).tobytes(),
                "gaps": np.array([gap for gap, _ in entries]).tobytes(),
                "sizes": [len(heap) for heap in self.heaps], "sums": self.sums.ravel().tolist()}

    def advance(self, centroids: np.ndarray, moved: list[float]) -> None:
        """Reassign the vectors whose gap is below the movement ``moved`` of their centroid's surroundings."""
        popped, owners = [], []
        for centroid, heap in enumerate(self.heaps):
            while heap and heap[0][0] <= moved[centroid]:
                popped.append(heappop(heap)[1])
                owners.append(centroid)
        if not popped:
            return
        found = self.vectors[popped]
        far = distances(found, centroids)
        nearest = far.argmin(axis=1)
        close = np.sqrt(far[np.arange(len(far)), nearest])
        far[np.arange(len(far)), nearest] = np.iinfo(np.int64).max
        other = np.sqrt(far.min(axis=1))
        gaps = other - close - ROUNDING * (other + close) + np.array(moved)[nearest]
        for gap, number, centroid in zip(gaps.tolist(), popped, nearest.tolist()):
            heappush(self.heaps[centroid], (gap, number))
        change = np.column_stack([found, np.ones(len(found), np.int64)])
        np.add.at(self.sums, nearest, change)
        np.subtract.at(self.sums, owners, change)


def _pack(vectors: DataFrame, k: int) -> DataFrame:
    """``vectors`` (key, vector) in blocks, one per Arrow batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                flat = batch["vector"].flatten().to_numpy()
                if np.abs(flat).max() > LARGEST:
                    raise ValueError(f"vector components beyond {LARGEST} do not fit exact distances")
                yield _batch([Block.new(batch["key"], flat.reshape(len(batch), -1), k)])

    return vectors.mapInArrow(run, STATE.format(key=vectors.schema["key"].dataType.simpleString()))


def _batch(blocks: list[Block]) -> pa.RecordBatch:
    rows = [block.row() for block in blocks]
    columns = {name: pa.array([row[name] for row in rows]) for name in rows[0] if name != "keys"}
    for name, kind in (("sizes", pa.int32()), ("sums", pa.int64())):
        columns[name] = pa.array([row[name] for row in rows], pa.list_(kind))
    keys = pa.concat_arrays([row["keys"] for row in rows])
    ends = np.cumsum([0, *[len(row["keys"]) for row in rows]])
    return pa.RecordBatch.from_pydict({"keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), keys), **columns})


def _blocks(batch: pa.RecordBatch, k: int) -> Iterator[Block]:
    for place in range(len(batch)):
        row = {name: batch[name][place] for name in batch.schema.names}
        yield Block.read({name: value.values if name == "keys" else value.as_py() for name, value in row.items()}, k)


def _advanced(blocks: DataFrame, centroids: np.ndarray, moved: list[float]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch, len(centroids)):
                block.advance(centroids, moved)
                yield _batch([block])

    return blocks.mapInArrow(run, blocks.schema)


def _means(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Floor of each centroid's mean vector; a centroid without vectors stays."""
    sums = blocks.select(F.posexplode("sums").alias("at", "part")).groupBy("at").agg(
        F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    totals = {r["at"]: int(r["total"]) for r in sums.collect()}
    k, width = len(centroids), centroids.shape[1] + 1
    table = [[totals.get(c * width + d, 0) for d in range(width)] for c in range(k)]
    return np.array([[total // row[-1] for total in row[:-1]] if row[-1] else old for row, old in zip(table, centroids.tolist())],
                    np.int64)


@dataclass
class Clustering:
    vectors: DataFrame
    centroids: list[list[int]]


def cluster_vectors(rows: DataFrame, centroids: list[list[int]], rounds: int, key: str = "vec_id",
                    vector: str = "vector") -> Clustering:
    """Cluster ``rows`` around ``centroids`` moved ``rounds`` times to the floor of their vectors' means.

    ``vector`` holds whole numbers, as many as a centroid has.  Returns per row
    ``key``, ``cluster`` (number of the nearest final centroid, the smaller one
    on a tie) and ``distance`` (squared), and the final centroids.  Rows that
    repeat a key or a vector count each; a null key is kept.  Without rows or
    centroids the result is empty.
    """
    k, kind = len(centroids), rows.schema[key].dataType.simpleString()
    if not k:
        return Clustering(rows.select(key, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), [])
    current, moved = np.array(centroids, np.int64), [0.0] * k
    blocks = _pack(rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")), k)
    for _ in range(rounds):
        blocks = durable(_advanced(blocks, current, moved))
        previous, current = current, _means(blocks, current)
        steps = np.sqrt(((current - previous) ** 2).sum(axis=1)) * (1 + ROUNDING)
        others = [max(np.delete(steps, c), default=0.0) for c in range(k)]
        moved = [before + own + other for before, own, other in zip(moved, steps.tolist(), others)]

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch, k):
                block.advance(current, moved)
                cluster = np.zeros(len(block.vectors), np.int32)
                for centroid, heap in enumerate(block.heaps):
                    cluster[[number for _, number in heap]] = centroid
                distance = ((block.vectors - current[cluster]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_pydict({key: block.keys, "cluster": cluster, "distance": distance})

    return Clustering(durable(blocks.mapInArrow(labelled, f"`{key}` {kind}, cluster int, distance long")), current.tolist())
