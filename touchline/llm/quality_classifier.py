"""Text quality classifier on supervised subword embeddings.

Every hashed word, pair of words and character n-gram has a learned vector. A
document is the average of the vectors of all of them in it, and a softmax layer
turns the average into class probabilities. Vectors and layer are trained together
by stochastic gradient descent.

The model is fitted on a bounded sample of labelled documents
(``sample_size``, chosen by a hash of the id, so the choice does not depend on
partitioning). Features of the sampled texts are extracted by Spark tasks; only
their sparse counts reach the driver. Scoring runs over all whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import hashed_ngrams as ng
from touchline.llm.common import binary_texts, documents, text_chunks

NGRAM_SIZES = (3, 4)
SAMPLE_SIZE = 3000
KEEP_FROM = 0.3


@dataclass
class QualityModel:
    """``weight[f]`` is feature ``f``'s share of the margin between class 1 and class 0."""

    weight: np.ndarray
    bias: float


def _features(pieces: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, owner = ng.joined(pieces)
    yield from ng.words(data, owner)
    chars, of = ng.characters(data, owner)
    for n in NGRAM_SIZES:
        yield ng.char_ngrams(chars, of, n)


def _sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = binary_texts(batch.column("text"))
        for label, text in zip(batch.column("label").to_pylist(), texts, strict=True):
            counts = np.zeros(ng.BUCKETS, np.int64)
            for _, pieces in text_chunks([text]):
                for buckets, _ in _features(pieces):
                    counts += np.bincount(buckets, minlength=ng.BUCKETS)
            found = np.flatnonzero(counts)
            share = counts[found] / max(1, counts.sum())
            yield pa.RecordBatch.from_pydict({
                "label": pa.array([label], pa.int32()),
                "features": pa.array([found.astype("<u2").tobytes()], pa.binary()),
                "shares": pa.array([share.astype("<f4").tobytes()], pa.binary())})


def train(labelled: DataFrame, sample_size: int = SAMPLE_SIZE, dim: int = 8, epochs: int = 12,
          rate: float = 4.0, seed: int = 7) -> QualityModel:
    """Fit on at most ``sample_size`` rows of ``labelled`` (doc_id, text, label 0 or 1).

    Rows with a NULL label are ignored. Without any labelled row the model
    gives every text a score of 0.5.
    """
    rows = (labelled.mapInArrow(_sample_counts, "label int, features binary, shares binary")).collect()
    rows.sort(key=lambda r: (r.label, bytes(r.features), bytes(r.shares)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (ng.BUCKETS, dim)).astype(np.float32)
    layer = np.zeros((dim, 2), np.float32)
    bias = np.zeros(2, np.float32)
    docs = [(np.frombuffer(r.features, "<u2"), np.frombuffer(r.shares, "<f4"), r.label) for r in rows]
    total, done = epochs * max(1, len(docs)), 0
    for _ in range(epochs):
        for k in rng.permutation(len(docs)):
            found, share, label = docs[k]
            step = rate * (1 - done / total)
            done += 1
            mean = share @ vectors[found]
            logits = mean @ layer + bias
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[label] -= 1
            back = layer @ p
            layer -= step * 0.25 * np.outer(mean, p)
            bias -= step * 0.01 * p
            vectors[found] -= (step * share)[:, None] * back
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                  out: str = "score") -> DataFrame:
    """All columns of ``docs`` plus ``out``: the probability of class 1, from the whole text.

    NULL and empty texts get the score of a text without features. A column of
    ``docs`` named like ``out`` is replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)  # one float per bucket
    kept = [c for c in docs.columns if c != out]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, bias = shared.value.weight, shared.value.bias
        for batch in batches:
            texts = binary_texts(batch.column(text_col))
            total, count = np.zeros(len(texts)), np.zeros(len(texts))
            for index, pieces in text_chunks(texts):
                index = np.array(index)
                for buckets, of in _features(pieces):
                    np.add.at(total, index, np.bincount(of, weight[buckets], minlength=len(pieces)))
                    np.add.at(count, index, np.bincount(of, minlength=len(pieces)))
            margin = np.clip(total / np.maximum(count, 1) + bias, -50, 50)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(1 / (1 + np.exp(-margin)))], [*kept, out])

    source = docs.select(*[F.col(f"`{c}`") for c in kept])
    return source.mapInArrow(score, source.withColumn(out, F.lit(0.0)).schema)


def fold(id_col: str, parts: int) -> F.Column:
    """A stable fold number of a row: the CRC-32 of its id's text, modulo ``parts``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def sample_of_labels(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Texts of at most ``sample_size`` labelled documents outside fold 0 of 5."""
    chosen = (labels.where(F.col("quality").isin(0, 1) & (fold("doc_id", 5) != 0))
              .select("doc_id", F.col("quality").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_size))
    # At most sample_size rows of two numbers, so this side is small at any scale.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = train(sample_of_labels(docs, labels))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
