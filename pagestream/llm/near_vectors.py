"""Nearest vectors by Euclidean distance, found in a few lists of an index.

Vectors are dealt to the list of their nearest centre, and a query looks only
into the lists whose centres are nearest to it.  There, vectors are rotated at
random and compared one block of columns at a time: the distance over the
columns seen so far says how large the whole one will be, and candidates that
are too far by a wide margin are abandoned.  What is left is measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagestream.llm.tables import read_table, written
from pagestream.llm.vectors import as_lists, as_matrix, finite_vectors

#: Vectors that centres and the number of lists to search are fitted on, at most.
SAMPLE_ROWS = 16_384
#: A list has about this many vectors, unless the sample is too small for that many lists.
LIST_ROWS = 1024
SAMPLE_ROWS_PER_LIST = 64
#: Share of the true neighbours that the lists searched hold, measured within the sample.
TARGET_RECALL = 0.98
#: Vectors and queries that one task compares with each other.
SLICE_ROWS = 8192
QUERY_ROWS = 2048
#: Columns compared between two tests, and how many standard errors too far is too far.
BLOCK_COLUMNS = 16
MARGIN = 3.0


def square_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``, up to rounding."""
    return np.maximum(np.square(a).sum(1)[:, None] + np.square(b).sum(1) - 2 * a @ b.T, 0)


@dataclass
class ListIndex:
    """The lists' centres, and how many lists a query searches."""

    centres: np.ndarray
    probes: int

    def lists(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest lists of each vector, nearest first."""
        parts = [
            np.argsort(square_distances(vectors[i : i + SLICE_ROWS], self.centres), axis=1, kind="stable")[:, :count]
            for i in range(0, len(vectors), SLICE_ROWS)
        ]
        return np.concatenate(parts).astype(np.int32) if parts else np.zeros((0, count), np.int32)


def find_centres(sample: np.ndarray, count: int, steps: int = 12) -> np.ndarray:
    """Centres of ``count`` groups of the vectors, by repeated averaging."""
    centres = sample[np.random.default_rng(0).permutation(len(sample))[:count]]
    for _ in range(steps):
        nearest = ListIndex(centres, 1).lists(sample, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        sizes = np.bincount(nearest, minlength=count)[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def fit_index(vectors: DataFrame, k: int) -> ListIndex | None:
    """An index fitted on at most ``SAMPLE_ROWS`` vectors; None without vectors.

    The number of lists to search is the smallest that finds ``TARGET_RECALL``
    of the ``k`` nearest neighbours of sampled vectors within the sample.  The
    whole table holds nearer ones, which share a list more often.
    """
    rows = vectors.count()
    if not rows:
        return None
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    some = vectors.where(place <= min(1.0, 2 * SAMPLE_ROWS / rows) * (1 << 30)).orderBy(place, "id").limit(SAMPLE_ROWS)
    sample = np.unique(as_matrix(some.toArrow()["vector"]).astype(float), axis=0)
    lists = max(1, min(-(-rows // LIST_ROWS), len(sample) // SAMPLE_ROWS_PER_LIST))
    index = ListIndex(find_centres(sample, lists), lists)
    asked = np.random.default_rng(1).permutation(len(sample))[:512]
    k = min(k, len(sample) - 1)
    if lists == 1 or k < 1:
        return index
    distances = square_distances(sample[asked], sample)
    distances[np.arange(len(asked)), asked] = np.inf
    neighbours = np.argpartition(distances, k - 1, axis=1)[:, :k]
    homes = index.lists(sample, 1)[:, 0][neighbours]
    ranks = np.argsort(index.lists(sample[asked], lists), axis=1)
    needed = np.sort(np.take_along_axis(ranks, homes, axis=1), axis=None)
    index.probes = int(needed[int(np.ceil(TARGET_RECALL * len(needed))) - 1]) + 1
    return index


def _with_lists(vectors: DataFrame, index: ListIndex, count: int) -> DataFrame:
    """``id``, ``vector`` and the ``lists`` of each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                lists = index.lists(as_matrix(batch.column(1)).astype(float), count)
                yield pa.RecordBatch.from_arrays([*batch.columns, as_lists(lists)], names=["id", "vector", "lists"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.select("id", "vector").schema)
    return vectors.select("id", "vector").mapInArrow(run, f"{fields}, lists array<int>")


def rotation(size: int) -> np.ndarray:
    """A random rotation, always the same one."""
    turn, triangle = np.linalg.qr(np.random.default_rng(2).standard_normal((size, size)))
    return turn * np.sign(np.diag(triangle))


def scan_slice(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple]:
    """Each query's id, and ids and distances of its ``k`` nearest vectors, ties to the smaller id.

    The ``k`` candidates that are nearest over the first columns set a limit
    that the whole distance must keep.
    """
    size = vectors.shape[1]
    turn = rotation(size)
    blocks = np.split(vectors @ turn, range(BLOCK_COLUMNS, size, BLOCK_COLUMNS), axis=1)
    starts = np.split(queries @ turn, range(BLOCK_COLUMNS, size, BLOCK_COLUMNS), axis=1)
    rounding = 1e-12 * max(np.square(vectors).sum(1).max(), np.square(queries).sum(1).max())
    for first in range(0, len(queries), 64):
        partials = square_distances(starts[0][first : first + 64], blocks[0])
        for q, partial in enumerate(partials, first):
            left = np.flatnonzero(ids != query_ids[q])
            partial = partial[left]
            if len(left) > k:
                near = left[np.argpartition(partial, k - 1)[:k]]
                limit = np.square(vectors[near] - queries[q]).sum(1).max()
                seen = BLOCK_COLUMNS
                for block, start in zip(blocks[1:], starts[1:]):
                    kept = partial * size / seen <= limit * (1 + MARGIN / np.sqrt(seen)) ** 2 + rounding * size
                    left, partial = left[kept], partial[kept]
                    partial = partial + np.square(block[left] - start[q]).sum(1)
                    seen += block.shape[1]
                left = left[partial <= limit + rounding * size]
            distances = np.sqrt(np.square(vectors[left] - queries[q]).sum(1))
            best = np.lexsort((ids[left], distances))[:k]
            yield np.full(len(best), query_ids[q]), ids[left][best], distances[best]


def nearest(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``distance`` of the ``k`` nearest vectors found for each query.

    Both inputs have a whole-number ``id`` and a ``vector``, all of one length.
    A query's own id is left out.  A list longer than ``SLICE_ROWS``, such as
    one full of copies, is searched in slices, so no task holds it whole.
    """
    schema = "query_id long, id long, distance double"
    index = fit_index(vectors, k)
    if index is None:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, id long, distance double")
    stored = written(_with_lists(vectors, index, 1).withColumn("list", F.col("lists")[0]).drop("lists"), "vector_lists")
    slices = [1] * len(index.centres)
    for row in stored.groupBy("list").count().collect():
        slices[row["list"]] = -(-row["count"] // SLICE_ROWS)
    of_list = F.get(F.lit(slices), F.col("list"))
    parts = -(-queries.count() // QUERY_ROWS) or 1

    asked = (
        _with_lists(queries, index, index.probes)
        .select("id", "vector", F.explode("lists").alias("list"))
        .withColumn("slice", F.explode(F.sequence(F.lit(0), of_list - 1)))
        .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    )
    searched = stored.withColumn("slice", F.pmod(F.xxhash64("id"), of_list).cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    )

    def scan(q: pa.Table, v: pa.Table) -> pa.Table:
        found: list = []
        if len(q) and len(v):
            sides = (part for t in (q, v) for part in (t["id"].to_numpy(), as_matrix(t["vector"]).astype(float)))
            found = list(scan_slice(*sides, k))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), columns[2]], ["query_id", "id", "distance"])

    key = ["list", "slice", "part"]
    best = asked.groupBy(*key).cogroup(searched.groupBy(*key)).applyInArrow(scan, schema)
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth embedding, by Euclidean distance.

    Queries are the rows whose ``vec_id`` is divisible by 100.  Vectors that
    are null, all zero, or hold a null or non-finite entry take no part.
    """
    vectors = finite_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    vectors = vectors.where(F.exists("vector", lambda v: v != 0))
    found = nearest(vectors.where("id % 100 = 0"), vectors, 10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
