"""Near-duplicate embeddings: spherical k-means cells, compared by blocked cosine products.

Vectors live in the cell of the nearest centroid and visit the next nearest ones, ``VISITS`` cells in
all. Two vectors meet if one visits the other's home, which finds nearly all links. With
``visits=None`` a vector visits every cell that could hold a partner, and no link is lost: if x is
linked to some y in another cell, then x lies no further beyond the plane between both centroids
than the two vectors lie apart. In many dimensions that is most cells. Centroids are fitted on at
most ``SAMPLE`` vectors.

Within a cell, blocks of at most about ``BLOCK`` vectors are multiplied with each other in
double precision. A block pair returns only a count of links per vector and the links to each
local group's smallest id, never all pairs, so a cell that holds most vectors is just more blocks.
Equal vectors are compared once and counted as often as they occur.

Two vectors are linked when their cosine is at least ``MIN_COSINE``. Vectors that are null, all
zero, or hold nulls or values that are not finite are linked with nothing; so are vectors of
different lengths with each other. A row with a null id is never linked. Rows that repeat an id
are vectors of their own, in the component of that id. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenfold.llm.components import components
from lumenfold.session import scratch_path
from lumenfold.tables import read_table

MIN_COSINE = 0.95
SAMPLE = 20_000
CELL_VECTORS = 2_000
MAX_CELLS = 1_024
BLOCK = 8_000
STRIPE = 500
VISITS = 3
ROUNDS = 8


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(v, np.float64) for v in column])


def fit_centroids(vectors: np.ndarray, cells: int, seed: int = 1) -> np.ndarray:
    """Spherical k-means: unit centroids that maximise the summed cosine to their vectors."""
    centroids = vectors[np.random.default_rng(seed).permutation(len(vectors))[:cells]]
    for _ in range(ROUNDS):
        home = (vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, vectors)
        filled = np.linalg.norm(sums, axis=1) > 0
        centroids = np.where(filled[:, None], sums, centroids)
        centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    return np.unique(centroids, axis=0)


def _visited(vectors: np.ndarray, centroids: np.ndarray, min_cosine: float, visits: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's home cell, and whether it visits each cell; it visits its home too."""
    near = vectors @ centroids.T
    home = near.argmax(axis=1)
    if visits is None:
        reach = math.sqrt(2 - 2 * min_cosine) + 1e-9
        apart = np.sqrt(np.maximum(0, 2 - 2 * centroids @ centroids.T))[home]
        return home, near.max(axis=1, keepdims=True) - near <= reach * apart + 1e-12
    visited = np.zeros(near.shape, bool)
    visited[np.arange(len(near))[:, None], np.argsort(-near, axis=1, kind="stable")[:, :visits]] = True
    return home, visited


def _groups(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id each row (``left``) and column (``right``) of ``linked`` is connected with."""
    top = np.iinfo(np.int64).max
    while True:
        new_left, new_right = left.copy(), right.copy()
        for i in range(0, len(left), STRIPE):
            stripe = linked[i : i + STRIPE]
            new_left[i : i + STRIPE] = np.minimum(left[i : i + STRIPE], np.where(stripe, right, top).min(axis=1))
            new_right = np.minimum(new_right, np.where(stripe, new_left[i : i + STRIPE, None], top).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _compare(min_cosine: float):
    def links(cell: int, residents: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        """Links of the vectors at home in ``cell`` with all of its members."""
        vectors, others = _matrix(residents["vector"]), _matrix(members["vector"]).T
        linked = np.concatenate([vectors[i : i + STRIPE] @ others >= min_cosine for i in range(0, len(vectors), STRIPE)])
        ids, other_ids = residents["id"].to_numpy(), members["id"].to_numpy()
        counts = linked @ members["copies"].to_numpy()
        # A guest counts a resident here unless that one visits the guest's home and is counted there.
        homes = members["home"].to_numpy()
        guests = np.flatnonzero(linked.any(axis=0) & (homes != cell))
        seen = np.zeros((len(ids), max(homes.max(), cell) + 1), bool)
        for row, cells in enumerate(residents["cells"]):
            cells = np.frombuffer(cells, np.int32)
            seen[row, cells[cells < seen.shape[1]]] = True
        missed = np.zeros(len(other_ids), np.int64)
        missed[guests] = residents["copies"].to_numpy() @ (linked[:, guests] & ~seen[:, homes[guests]])
        left, right = _groups(linked, ids, other_ids)
        return pd.DataFrame({
            "id": np.concatenate([ids, other_ids]), "links": np.concatenate([counts, missed]), "other": np.concatenate([left, right])
        })

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        cell, *blocks = key
        sides = [rows[rows["own"] == block] for block in dict.fromkeys(blocks)]
        found = [pd.DataFrame({"id": [], "links": [], "other": []}, dtype=np.int64)]
        for a, b in [(0, 0)] if len(sides) == 1 else [(0, 1), (1, 0)]:
            residents, members = sides[a][sides[a]["home"] == cell], sides[b]
            if len(residents) and len(members):
                found.append(links(cell, residents, members))
        every = pd.concat(found)
        return every[(every["links"] > 0) | (every["id"] != every["other"])]

    return run


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, visits: int | None = VISITS) -> DataFrame:
    """Every row's vec_id, n_links, component_id and kept (whether it represents its component)."""
    spark = vectors.sparkSession
    folder = scratch_path(spark, "near-vectors")
    values = F.col("embedding").cast("array<double>")
    usable = (
        F.col("vec_id").isNotNull()
        & F.exists(values, lambda x: x != 0)
        & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    )
    rows = vectors.select("vec_id", F.when(F.coalesce(usable, F.lit(False)), values).alias("values"))
    distinct = rows.where("values is not null").groupBy("values").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")
    )
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    lengths = [row[0] for row in distinct.select(F.size("values")).distinct().collect()]
    found = [_compare_all(distinct.where(F.size("values") == n), n, min_cosine, visits, f"{folder}/{n}") for n in lengths]
    if not found:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    links = pairs.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(pairs.select(F.col("id").alias("a"), F.col("other").alias("b")))
    described = (
        distinct.join(links, "id").join(groups, "id", "left").select(
            "values", F.col("links") - 1, F.coalesce("component", "id")
        ).toDF("values", "n_links", "component_id")
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(described, "values", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _compare_all(distinct: DataFrame, length: int, min_cosine: float, visits: int | None, folder: str) -> DataFrame:
    """(id, links, other) rows whose links sum to each vector's count and whose ids are connected."""
    spark = distinct.sparkSession
    sample = distinct.orderBy(F.xxhash64("id")).limit(SAMPLE).select("values").toArrow()["values"]
    fitted = _unit(np.stack([np.asarray(v.as_py()) for v in sample]))
    centroids = fit_centroids(fitted, max(1, min(MAX_CELLS, distinct.count() // CELL_VECTORS)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = _unit(batch.column(2).flatten().to_numpy().reshape(-1, length))
            home, visited = _visited(units, centroids, min_cosine, visits)
            cells = pa.array([np.flatnonzero(row).astype(np.int32) for row in visited], pa.list_(pa.int32()))
            vector = pa.array([unit.tobytes() for unit in units], pa.binary())
            packed = pa.array([np.flatnonzero(row).astype(np.int32).tobytes() for row in visited], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(home.astype(np.int32)), cells, packed, vector],
                ["id", "copies", "home", "visited", "cells", "vector"],
            )

    distinct.select("id", "copies", "values").mapInArrow(
        assign, "id bigint, copies bigint, home int, visited array<int>, cells binary, vector binary"
    ).write.parquet(folder)
    placed = spark.read.parquet(folder)
    members = placed.select("id", "copies", "home", "cells", "vector", F.explode("visited").alias("cell"))
    # One row per cell, so at most MAX_CELLS.
    sizes = placed.select(F.explode("visited").alias("cell")).groupBy("cell").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")
    )
    members = members.join(F.broadcast(sizes), "cell").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # A block goes to every pair of blocks that it is part of.
    pairs = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.withColumns({"i": F.least("own", "with"), "j": F.greatest("own", "with")}).drop("with", "blocks")
    return pairs.groupBy("cell", "i", "j").applyInPandas(
        _compare(min_cosine), "id bigint, links bigint, other bigint"
    ).checkpoint()


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the smallest id of each group is kept."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
