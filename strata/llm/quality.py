"""Text quality by nearest-neighbour voting among labelled documents.

A document becomes a vector of hashed byte trigrams, weighted by how rare they
are, and a truncated singular value decomposition of the labelled sample turns
it into a short latent vector. Every document is compared with every labelled
vector in blocks of exact cosine products, and the nearest labels vote with
their similarity as weight.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import texts as text_arrays
from strata.llm.language import held_out
from strata.llm.storage import prepare
from strata.session import ship_with_tasks
from strata.sources.files import read_table

#: Features, documents compared at once, and bytes hashed at once.
FEATURES, ROWS, PIECE = 4096, 512, 1 << 20
#: The last features tell how much of a text repeats what stood so many bytes before (a word said again and again).
REPEATS, REPEAT_WEIGHT = range(3, 19), 2
HASHED = FEATURES - len(REPEATS)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Documents by hashed byte trigrams (case kept, digits alike), as damped relative frequencies."""
    data, bounds = text_arrays.text_bytes(texts)
    counts = np.zeros(len(texts) * FEATURES, np.float32)
    alike = np.arange(256, dtype=np.uint32)
    alike[48:58] = 48
    line = np.concatenate((np.zeros(2, np.uint32), alike[data]))
    for low, high, numbers, starts in text_arrays.pieces(bounds, PIECE):
        first = max(low - REPEATS[-1], 0)
        code = (line[first:high] << 16) | (line[first + 1 : high + 1] << 8) | line[first + 2 : high + 2]
        sizes = np.diff(np.append(starts, high - low))
        # Neither a trigram nor a repetition reaches into the text before.
        into = np.arange(low, high) - np.repeat(bounds[numbers], sizes)
        own = code[low - first :].copy()
        own[into == 0] &= np.uint32(0xFF)
        own[into == 1] &= np.uint32(0xFFFF)
        place = ((own * np.uint32(2654435761)) >> np.uint32(8)) % np.uint32(HASHED)
        owner = np.repeat((numbers - numbers[0]) * FEATURES, sizes)
        found = np.bincount(owner + place, minlength=(numbers[-1] - numbers[0] + 1) * FEATURES)
        for column, back in enumerate(REPEATS, HASHED):
            again = np.zeros(high - low, np.int64)
            start = max(back - (low - first), 0)
            again[start:] = own[start:] == code[low - first + start - back : len(code) - back]
            again[into < back + 2] = 0
            found[(numbers - numbers[0]) * FEATURES + column] = REPEAT_WEIGHT * np.add.reduceat(again, starts)
        counts[numbers[0] * FEATURES : (numbers[-1] + 1) * FEATURES] += found
    return np.sqrt(counts.reshape(len(texts), FEATURES) / np.maximum(np.diff(bounds), 1)[:, None].astype(np.float32))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class LabelledVectors:
    """Labelled documents as latent vectors, and the projection that leads there."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int):
        self.share = float(labels.mean()) if len(labels) else 0.5
        self.neighbours = min(neighbours, len(labels))
        self.mean = features.mean(0) if len(labels) else np.zeros(FEATURES, np.float32)
        spread = features.std(0) if len(labels) else np.zeros(FEATURES, np.float32)
        self.scale = np.where(spread > 0, 1 / np.sqrt(spread + 1e-4), 0).astype(np.float32)
        weighted = (features - self.mean) * self.scale
        # Randomised decomposition: a few power steps on a fixed random start.
        start = np.random.default_rng(6).standard_normal((FEATURES, dimensions + 16)).astype(np.float32)
        for _ in range(4):
            start = np.linalg.qr(weighted.T @ (weighted @ start))[0] if len(labels) else start
        _, _, right = np.linalg.svd(weighted @ start, full_matrices=False)
        self.axes = (start @ right.T)[:, :dimensions].astype(np.float32)
        self.vectors = _unit(weighted @ self.axes)
        self.labels = labels.astype(np.float32)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Weighted share of label 1 among each document's nearest labelled vectors."""
        if not self.neighbours:
            return np.full(len(features), self.share)
        near = _unit(((features - self.mean) * self.scale) @ self.axes) @ self.vectors.T
        best = np.argpartition(-near, self.neighbours - 1, axis=1)[:, : self.neighbours]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 0) ** 4
        # One vote's worth of the overall share settles documents that nothing resembles.
        return ((weight * self.labels[best]).sum(1) + 0.01 * self.share) / (weight.sum(1) + 0.01)


def fit(
    docs: DataFrame, labels: DataFrame, label_col: str, documents: int = 4000, dimensions: int = 64, neighbours: int = 15,
    id_col: str = "doc_id", text_col: str = "text",
) -> LabelledVectors:
    """Latent vectors of about ``documents`` labelled documents, chosen by a hash of the id.

    Labels are 0 or 1. Labels without a document and NULL labels teach nothing;
    without any label every score is 0.5.
    """
    ship_with_tasks(sys.modules[__name__], text_arrays)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label is not null")
    luck = F.pmod(F.xxhash64(F.lit(6), "id"), F.lit(1 << 20)) / float(1 << 20)
    known = known.where(luck < min(1.0, documents / max(known.count(), 1)))

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in trigram_counts(texts).astype(np.float16)], pa.binary())

    # The sample is bounded by ``documents``, so it may go to every executor.
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id")
    rows = sample.select("id", "label", features("text").alias("f")).toPandas().sort_values(["id", "f"])
    found = np.frombuffer(b"".join(rows.f), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return LabelledVectors(found, rows.label.to_numpy(np.float32), dimensions, neighbours)


def quality(text: Column, model: LabelledVectors) -> Column:
    """Scores from 0 to 1, higher when label 1 is likelier; NULL texts count as empty."""
    ship_with_tasks(sys.modules[__name__], text_arrays)
    # The plain tables (of a bounded sample) travel; the class comes with the task's code.
    shared = SparkSession.getActiveSession().sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        labelled = LabelledVectors.__new__(LabelledVectors)
        vars(labelled).update(shared.value)
        out = [labelled.scores(trigram_counts(texts.slice(at, ROWS))) for at in range(0, len(texts), ROWS)]
        return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

    return score(text)


def score_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from two thirds of the labelled ones."""
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id", 3, 1))
    scored = docs.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), quality(F.col("text"), fit(docs, labels, "quality")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
