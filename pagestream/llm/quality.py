"""Quality scores for documents from a Naive Bayes support vector machine.

A text is the set of its byte n-grams, hashed to a fixed number of buckets.
Each indicator is scaled by the log ratio of its frequency in good and in bad
training texts, and a linear hinge-loss model is fitted on the scaled, unit
length vectors by dual coordinate descent.  Its margins become probabilities
by a logistic curve fitted on texts that the model did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestream.llm.tables import read_table
from pagestream.llm.text_arrays import blocks

NGRAM = 3
BUCKET_BITS = 18
#: Labelled texts that a model is fitted on, at most: the first by a hash of their id.
TRAINING_ROWS = 8000
#: Texts scored below this are rejected.
ACCEPT = 0.3


@dataclass
class QualityModel:
    """Weights by bucket and the logistic curve over the margin."""

    weights: np.ndarray
    slope: float
    offset: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; null counts as empty."""
        margins = np.zeros(len(texts))
        for row, grams in text_grams(texts):
            if len(grams):
                margins[row] = self.weights[grams].sum(dtype=np.float64) / np.sqrt(len(grams))
        return _logistic(self.slope * margins + self.offset)


def text_grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's distinct n-gram buckets; shorter texts have none."""
    seen = np.zeros(1 << BUCKET_BITS, np.int32)
    for block in blocks(texts):
        data = block.data.astype(np.uint32)
        size = max(0, len(data) - NGRAM + 1)
        codes = np.zeros(size, np.uint32)
        for k in range(NGRAM):
            codes = (codes << np.uint32(8)) | data[k : k + size]
        codes = (codes * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
        order = np.arange(size, dtype=np.int32)
        for i in range(len(block)):
            start, end = block.starts[i], block.starts[i + 1] - NGRAM + 1
            own = codes[start : max(start, end)]
            places = order[: len(own)]
            seen[own] = places
            yield block.first + i, own[seen[own] == places]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def log_count_ratios(grams: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log of each bucket's smoothed share in texts of label 1 over that in label 0."""
    shares = []
    for label in (1, 0):
        own = [g for g, y in zip(grams, labels) if y == label]
        counts = 1.0 + np.bincount(np.concatenate(own), minlength=1 << BUCKET_BITS)
        shares.append(counts / counts.sum())
    return np.log(shares[0] / shares[1])


def fit_hinge(grams: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 1.0, epochs: int = 12) -> np.ndarray:
    """Weights by bucket (ratios included) that minimise the hinge loss.

    Dual coordinate descent: one multiplier a text, each in turn set to its
    optimum.  The rarer class weighs as much in total as the other.
    """
    signs = np.where(labels == 1, 1.0, -1.0)
    share = (signs > 0).mean()
    caps = cost * np.where(signs > 0, 0.5 / share, 0.5 / (1 - share))
    rows = []
    for own in grams:
        x = ratios[own]
        rows.append(x / max(np.sqrt(len(own)), 1.0))
    squares = np.array([max(float(x @ x), 1e-12) for x in rows])
    weights, duals = np.zeros(1 << BUCKET_BITS), np.zeros(len(rows))
    random = np.random.default_rng(0)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            gradient = signs[i] * (weights[grams[i]] @ rows[i]) - 1
            new = min(max(duals[i] - gradient / squares[i], 0.0), caps[i])
            if new != duals[i]:
                weights[grams[i]] += (new - duals[i]) * signs[i] * rows[i]
                duals[i] = new
    return weights * ratios


def fit_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, by Newton steps."""
    ones = (labels == 1).sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    x = np.stack([margins, np.ones(len(margins))], 1)
    found = np.zeros(2)
    for _ in range(50):
        p = _logistic(x @ found)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        found += np.clip(np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * found), -5, 5)
    return float(found[0]), float(found[1])


def fit(grams: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """A model from training texts in random order.

    Without texts every score is 0.5, and with one label only, the smoothed
    share of label 1.
    """
    if len(set(labels.tolist())) < 2 or np.bincount(labels).min() < 5:
        share = ((labels == 1).sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, float(np.log(share / (1 - share))))
    unseen = np.arange(len(labels)) % 5 == 0
    if len(set(labels[unseen].tolist())) < 2:
        unseen = np.arange(len(labels)) % 2 == 0
    known = [g for g, u in zip(grams, unseen) if not u]
    if len(set(labels[~unseen].tolist())) < 2:
        known, unseen = grams, np.ones(len(labels), bool)
    y = labels if len(known) == len(grams) else labels[~unseen]
    weights = fit_hinge(known, y, log_count_ratios(known, y))
    margins = np.array([weights[g].sum() / max(np.sqrt(len(g)), 1.0) for g, u in zip(grams, unseen) if u])
    return QualityModel(weights.astype(np.float32), *fit_curve(margins, labels[unseen]))


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit a model on at most ``rows`` of the labelled documents.

    ``labels`` has ``doc_id`` and ``quality``; rows with a null in either are
    left out.  One task fits the model, on n-grams that the scan extracted.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
        .where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [g.astype(np.int32).tobytes() for _, g in text_grams(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array(grams, pa.binary())],
                names=["doc_id", "quality", "grams"],
            )

    def fit_rows(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("doc_id").sample(frac=1, random_state=0)
        model = fit([np.frombuffer(g, np.int32) for g in pdf.grams], pdf.quality.to_numpy())
        return pd.DataFrame([[model.weights.tobytes(), model.slope, model.offset]], columns=["weights", "slope", "offset"])

    found = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select(F.col("doc_id").cast("string").alias("doc_id"), "quality", "text")
        .mapInArrow(extract, "doc_id string, quality int, grams binary")
        .groupBy()
        .applyInPandas(fit_rows, "weights binary, slope double, offset double")
        .collect()
    )
    if not found:
        return fit([], np.zeros(0, np.int64))
    return QualityModel(np.frombuffer(found[0].weights, np.float32), found[0].slope, found[0].offset)


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row; null and empty texts are scored too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(batch.column("text")))], names=["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def accepted(documents: DataFrame, model: QualityModel, least: float = ACCEPT) -> DataFrame:
    """The rows, with all their columns, whose text scores at least ``least``."""
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(at)) >= least))

    return documents.mapInArrow(run, documents.schema)


def _held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model that a fifth of the documents never trained.

    Returns ``doc_id``, ``held_out`` (the document is of that fifth), ``score``
    from 0 to 1, and ``predicted``, 1 where the document is accepted.
    """
    documents = read_table(spark, data_dir, "documents")
    model = train(documents, read_table(spark, data_dir, "labels").where(~_held_out()))
    return score(documents, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )
