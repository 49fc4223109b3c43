"""Whitening of embeddings: uncorrelated components of equal variance.

Means and covariances are sums over all distinct vectors, taken per partition
and added up by Spark, so only matrices of the vectors' dimension leave the
cluster.  The driver takes the covariance apart (see
:mod:`pagestream.llm.spectral`), and the components go to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.llm.spectral import largest_components
from pagestream.llm.tables import read_table, written
from pagestream.llm.vectors import as_lists, as_matrix, finite_vectors

#: An embedding's entry ``c`` becomes the whole number ``floor(SCALE * c) + SHIFT``.
SCALE = 64
SHIFT = 1_000_000
COMPONENTS = 16


@dataclass
class Whitening:
    """The fitted rotation; components are rows, by falling variance."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def scaled_distances(self, vectors: np.ndarray) -> np.ndarray:
        """``rows * vectors - sums``: distances from the mean, exact for whole numbers."""
        return self.rows * vectors - self.sums

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.scaled_distances(vectors) / self.rows @ self.components.T / np.sqrt(self.variances)


def embedding_codes(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector`` with whole numbers, whose sums are exact."""
    return vectors.select("id", F.transform("vector", lambda c: F.floor(SCALE * c.cast("double")) + SHIFT).alias("vector"))


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sums of ``measure(block)``, an array of one length for every block of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(as_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    parts = vectors.select("vector").mapInArrow(run, f"cell long, value {kind}")
    cells = parts.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()
    return np.array([r.value for r in cells])


def mean_parts(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and their sum in each dimension."""
    kind = vectors.schema["vector"].dataType.elementType.simpleString()
    totals = _totals(vectors, lambda x: np.append(x.sum(0), x.dtype.type(len(x))), kind)
    return (int(totals[-1]), totals[:-1]) if len(totals) else (0, totals)


def covariance(vectors: DataFrame, rows: int, sums: np.ndarray) -> np.ndarray:
    """The covariance with divisor ``rows``; the mean is taken off before multiplying."""

    def products(x: np.ndarray) -> np.ndarray:
        centred = (rows * x - sums) / rows
        return (centred.T @ centred / rows).reshape(-1)

    return _totals(vectors, products, "double").reshape(len(sums), len(sums))


def fit(distinct: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """A whitening to at most ``count`` components, from vectors of whole numbers.

    Directions in which the vectors do not vary have no component.  None if
    there are no vectors.
    """
    rows, sums = mean_parts(distinct)
    if not rows:
        return None
    matrix = covariance(distinct, rows, sums)
    variances, components = largest_components(matrix, count)
    varied = variances > len(matrix) * np.finfo(float).eps * np.abs(matrix).max()
    return Whitening(rows, sums, components[varied], variances[varied], float(np.trace(matrix)))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``id``, the ``whitened`` vector, and ``deviation``.

    ``deviation`` is the squared distance from the mean times ``rows ** 2``, a
    whole number; null where it takes more than 64 bits.  Repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column(1))
            if len(x):
                away = model.scaled_distances(x)
                too_large = np.square(away.astype(float)).sum(1) >= 2.0**63
                squares = pa.array(np.square(away).sum(1), mask=too_large)
                yield pa.RecordBatch.from_arrays([batch.column(0), as_lists(model.apply(x)), squares], names=["id", "whitened", "deviation"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "vector").mapInArrow(run, f"id {kind}, whitened array<double>, deviation long")


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the whitened vectors' covariance is from the identity, at its worst entry."""
    white = whiten(distinct.select(F.lit(0).alias("id"), "vector"), model).select(F.col("whitened").alias("vector"))
    return float(np.abs(covariance(white, *mean_parts(white)) - np.eye(len(model.variances))).max())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 strongest components of every embedding, scaled to variance 1.

    Equal vectors count once in the fit.  Embeddings that are null or hold a
    null or non-finite entry are left out; without any others, or if all are
    equal, there are no rows.
    """
    codes = embedding_codes(finite_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"))
    distinct = written(codes.select("vector").distinct(), "distinct_embeddings")
    model = fit(distinct)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return spark.createDataFrame([], schema)
    explained = F.lit((model.variances / model.total_variance).tolist())
    return (
        whiten(codes, model)
        .select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            F.col("id").alias("vec_id"),
            (F.col("place") + 1).alias("component"),
            F.lit(model.rows).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("place")).alias("explained"),
            F.lit(identity_error(distinct, model)).alias("identity_error"),
        )
    )
