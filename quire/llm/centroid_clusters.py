"""Clustering of vectors around centroids, exact in integers, with most centroids ruled out beforehand.

Vectors are scaled to integers and rotated once onto the main axes of the whole table. The leading rotated
coordinates and the length of the rest are stored beside each vector. The squared distance of the leading parts
plus the squared difference of the two rest lengths is never more than the true squared distance, so a centroid
whose bound exceeds a distance already found is out. The others are compared in integers. The rotation thus
decides how much work there is, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.storage import save
from quire.llm.textbytes import carried


class Centroids:
    """Centroids in integers, with their rotated leading coordinates and the length of the rest."""

    def __init__(self, points: list[list[int]], centre: np.ndarray, axes: np.ndarray, leading: int):
        self.points, self._centre, self._axes, self._leading = np.array(points, np.int64), centre, axes, leading
        self.lead, self.rest = self.rotate(self.points)

    def rotate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = (points - self._centre) @ self._axes
        return turned[:, : self._leading], np.sqrt((turned[:, self._leading :] ** 2).sum(axis=1))

    def nearest(self, points: np.ndarray, lead: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each point and the squared distance; the smaller number wins a tie."""
        bounds = ((lead[:, None] - self.lead) ** 2).sum(axis=2) + (rest[:, None] - self.rest) ** 2
        # More than the rounding errors of the bound, which grow with the lengths.
        bounds -= 1e-9 * (((lead**2).sum(axis=1) + rest**2)[:, None] + (self.lead**2).sum(axis=1) + self.rest**2 + 1)
        order = np.argsort(bounds, axis=1)
        best, found = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
        rows = np.arange(len(points))
        for turn in range(len(self.points)):
            rows = rows[bounds[rows, order[rows, turn]] <= best[rows]]
            tried = order[rows, turn]
            far = ((points[rows] - self.points[tried]) ** 2).sum(axis=1)
            closer = (far < best[rows]) | (far == best[rows]) & (tried < found[rows])
            best[rows[closer]], found[rows[closer]] = far[closer], tried[closer]
        return found, best


def cluster_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", size: int = 64, k: int = 8,
                    rounds: int = 10, scale: int = 1024, seed: int = 3, leading: int = 12) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) for each vector of ``size`` finite components.

    Components are rounded down to whole multiples of 1 / ``scale``. The ``k`` vectors with the smallest hash of
    ``seed`` and id are the first centroids; in each round all vectors go to the nearest one, which then moves to
    their mean, rounded down. An empty cluster keeps its centroid. Distances are squared and summed in ``inertia``.

    Vectors that are NULL, of another length, or have NULL, infinite or NaN components have no row, nor have those
    with components so large that squared distances exceed 64 bits (above 130,000 for 64 components). Repeated rows
    count each. With fewer than ``k`` vectors there are as many clusters as vectors. Other columns are left out.
    """
    limit = (2**62 / size) ** 0.5 / 2 / scale
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    # NaN compares above all numbers, so the limit leaves it out as well.
    usable = (F.size(vector) == size) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < limit, F.lit(False)))
    kept = vectors.filter(usable).select(F.col(vec_id).alias("vec_id"), whole.alias("point"))
    turn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    points = [row.point for row in kept.orderBy(turn, "point").limit(k).collect()]
    if not points:
        return kept.select("vec_id", *(F.lit(None).cast(kind).alias(name) for name, kind in _RESULT.items())).withColumnRenamed("vec_id", vec_id)

    centre, axes = _main_axes(kept, size)
    start = Centroids(points, centre, axes, leading)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = start.rotate(_matrix(batch, "point", size))
            ends = pa.array(np.arange(len(lead) + 1, dtype=np.int32) * lead.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(ends, lead.ravel()), pa.array(rest)], [*batch.schema.names, "lead", "rest"])

    turned = save(kept.mapInArrow(rotate, carried(kept, {"lead": T.ArrayType(T.DoubleType()), "rest": "double"})[0]), "rotated-vectors")

    def nearest(batch: pa.RecordBatch, centroids: Centroids) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        matrix = _matrix(batch, "point", size)
        return matrix, *centroids.nearest(matrix, _matrix(batch, "lead", start.lead.shape[1]), batch.column("rest").to_numpy())

    for _ in range(rounds):
        centroids = Centroids(points, centre, axes, leading)

        def sums(batch: pa.RecordBatch, centroids: Centroids = centroids) -> np.ndarray:
            matrix, found, _ = nearest(batch, centroids)
            total = np.zeros((len(centroids.points), size + 1), np.int64)
            for cluster in np.unique(found):
                total[cluster] = [*matrix[found == cluster].sum(axis=0), (found == cluster).sum()]
            return total

        for cluster, total in enumerate(_add_up(turned, sums, "long").reshape(len(points), size + 1).tolist()):
            if total[-1]:
                points[cluster] = [int(value) // int(total[-1]) for value in total[:-1]]

    last = Centroids(points, centre, axes, leading)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, found, far = nearest(batch, last)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(far)],
                                             ["vec_id", "cluster", "distance"])

    schema = carried(kept, {"cluster": "integer", "distance": "long"}, drop=("point",))[0]
    assigned = save(turned.mapInArrow(assign, schema), "assigned-vectors")
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = assigned.sparkSession.createDataFrame(
        [(c, inertia[c], sum(inertia.values()), [int(x) for x in points[c]]) for c in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return assigned.join(F.broadcast(clusters), "cluster").select(F.col("vec_id").alias(vec_id), *_RESULT)  # k rows


_RESULT = {"cluster": "int", "distance": "long", "cluster_inertia": "long", "inertia": "long", "centroid": "array<int>"}


def _matrix(batch: pa.RecordBatch, name: str, width: int) -> np.ndarray:
    values = batch.column(name).flatten().to_numpy().reshape(-1, width)
    return values.astype(np.int64) if values.dtype.kind == "i" else values


def _add_up(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of the array that ``measure`` makes of each, flat. Tasks add up their own batches first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                made = measure(batch).ravel()
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["cell", "value"])

    cells = rows.mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in sorted(cells.collect())])


def _main_axes(points: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean of all points and the axes of their spread, widest first."""

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        matrix = np.hstack([_matrix(batch, "point", size).astype(float), np.ones((batch.num_rows, 1))])
        return matrix.T @ matrix

    total = _add_up(points, moments, "double").reshape(size + 1, size + 1)
    centre = total[-1, :-1] / total[-1, -1]
    spread = total[:-1, :-1] / total[-1, -1] - np.outer(centre, centre)
    return centre, np.linalg.eigh(spread)[1][:, ::-1]
