"""Exact nearest vectors by inner product, accumulated one term at a time.

Vectors are turned into integer weights.  Candidates are held as postings: for
each dimension, the rows with a weight there.  A query scatters its weights
over the postings of its dimensions into an array with a score for every
candidate of a slice; the best of each slice are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagestream.llm.tables import read_table

#: Factor from vector components to integer weights.
SCALE = 256
#: Candidates and queries that one task scores against each other.
SLICE_ROWS = 8192
BLOCK_ROWS = 4096


def integer_weights(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``weights``, ``floor(SCALE * x)`` of each component.

    Vectors that are null or hold a null, infinite or not-a-number component
    are left out, as are rows without an id.
    """
    x = F.col(vector_column)
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
    return vectors.where(F.col(id_column).isNotNull() & x.isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col(id_column).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * SCALE)).alias("weights")
    )


def _sparse(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, dimension and weight of all weights other than zero, by dimension."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    rows = np.repeat(np.arange(len(lengths)), lengths)
    terms = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    weights = lists.flatten().to_numpy()
    kept = np.flatnonzero(weights)
    kept = kept[np.argsort(terms[kept], kind="stable")]
    return rows[kept], terms[kept], weights[kept]


def best_in_slice(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of each query, ties to the smaller id, its own id left out."""
    ids = candidates["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    rows, terms, weights = _sparse(candidates["weights"])
    ends = np.searchsorted(terms, np.arange(terms[-1] + 2 if len(terms) else 1))
    postings = []
    for start, end in zip(ends[:-1], ends[1:]):
        full = end - start == len(ids)
        postings.append((slice(None) if full else rows[start:end], weights[start:end]))
    query_rows, query_terms, query_weights = _sparse(queries["weights"])
    order = np.argsort(query_rows, kind="stable")
    query_terms, query_weights = query_terms[order], query_weights[order]
    bounds = np.searchsorted(query_rows[order], np.arange(len(query_ids) + 1))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for q, query_id in enumerate(query_ids):
        scores = np.zeros(len(ids), np.int64)
        for t, weight in zip(query_terms[bounds[q] : bounds[q + 1]], query_weights[bounds[q] : bounds[q + 1]]):
            if t < len(postings):
                where, there = postings[t]
                scores[where] += weight * there
        others = np.flatnonzero(ids != query_id)
        own = scores[others]
        if len(own) > k:
            least = np.partition(own, len(own) - k)[len(own) - k]
            others = others[own >= least]
        others = others[np.lexsort((ids[others], -scores[others]))[:k]]
        found.append((np.full(len(others), query_id), ids[others], scores[others]))
    columns = [np.concatenate(c) if found else np.zeros(0, np.int64) for c in (zip(*found) if found else ((), (), ()))]
    return pa.table(dict(zip(("query_id", "id", "score"), columns)))


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of each query's ``k`` best candidates.

    Both inputs come from :func:`integer_weights`.  Every query meets every
    candidate, in blocks of bounded size.  Vectors of different length are
    taken as zero beyond their end; a query without candidates has no rows.
    """
    slices = max(1, -(-candidates.count() // SLICE_ROWS))
    parts = max(1, -(-queries.count() // BLOCK_ROWS))
    by_slice = queries.withColumn("part", F.expr(f"cast(pmod(xxhash64(id), {parts}) as int)")).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))
    )
    by_part = candidates.withColumn("slice", F.expr(f"cast(pmod(xxhash64(id), {slices}) as int)")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    )

    def run(q: pa.Table, c: pa.Table) -> pa.Table:
        return best_in_slice(q, c, k)

    best = (
        by_slice.groupBy("slice", "part")
        .cogroup(by_part.groupBy("slice", "part"))
        .applyInArrow(run, "query_id long, id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest integer inner product for every fiftieth embedding.

    Queries are the rows whose ``vec_id`` is divisible by 50; each is compared
    with every other row.
    """
    weights = integer_weights(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return exact_top_k(weights.where("id % 50 = 0"), weights, 5).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
