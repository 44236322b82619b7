"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Features are the runs of one to three bytes of the lower-cased text, hashed
into buckets and weighted by term frequency times inverse document frequency;
a text's weights are scaled to a sum of one. Document frequencies are counted
over all training documents. The weights are trained on a bounded sample
(``SAMPLE_SIZE``), shared out evenly among the languages, with the follow-the-regularised-leader update and
elastic-net penalties, which leave most of them at exactly zero. One
temperature, fitted on sampled documents kept out of training, then scales the
scores so that they can be read as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import hashed_ngrams as ng
from touchline.llm.common import documents, text_chunks
from touchline.llm.quality_classifier import fold

NGRAM_SIZES = (1, 2, 3)
SAMPLE_SIZE = 3000
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # one row per bucket, one column per language
    bias: np.ndarray
    temperature: float


def _lowered(column: pa.Array) -> list[bytes]:
    return [t.lower().encode("utf-8", "replace") if t else b"" for t in column.to_pylist()]


def _features(pieces: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, owner = ng.joined(pieces)
    chars, of = ng.characters(data, owner)
    for n in NGRAM_SIZES:
        yield ng.char_ngrams(chars, of, n)


def _counts(text: bytes) -> np.ndarray:
    counts = np.zeros(ng.BUCKETS, np.int64)
    for _, pieces in text_chunks([text]):
        for buckets, _ in _features(pieces):
            counts += np.bincount(buckets, minlength=ng.BUCKETS)
    return counts


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per bucket seen in this partition: in how many of its texts it occurs."""
    total = np.zeros(ng.BUCKETS, np.int64)
    texts_seen = 0
    for batch in batches:
        texts = _lowered(batch.column("text"))
        texts_seen += len(texts)
        pending = np.zeros(ng.BUCKETS, bool)  # of the text that the last chunk ended with
        last = -1
        for index, pieces in text_chunks(texts, 1 << 17):
            index = np.array(index)
            seen = np.zeros((len(pieces), ng.BUCKETS), bool)
            for buckets, of in _features(pieces):
                seen[of, buckets] = True
            if index[0] == last:
                seen[0] |= pending
            else:
                total += pending
            # Only a long text has several pieces, and each of those but the last fills a chunk.
            total += seen[:-1].sum(axis=0)
            pending, last = seen[-1], index[-1]
        total += pending
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"bucket": pa.array([-1, *found], pa.int32()),
                                      "n": pa.array([texts_seen, *total[found]], pa.int64())})


def inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Smoothed IDF of each bucket over all rows of ``texts``; at most one row per bucket is collected."""
    per_partition = texts.select("text").mapInArrow(_document_frequencies, "bucket int, n long")
    found = {r.bucket: r.n for r in per_partition.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    total = found.pop(-1, 0)
    df = np.zeros(ng.BUCKETS)
    if found:
        df[list(found)] = list(found.values())
    return np.log((1 + total) / (1 + df)) + 1


def _sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), _lowered(batch.column("text")), strict=True):
            found, counts = np.flatnonzero(c := _counts(text)), None
            counts = c[found]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang], pa.string()),
                "buckets": pa.array([found.astype("<u2").tobytes()], pa.binary()),
                "counts": pa.array([counts.astype("<u4").tobytes()], pa.binary())})


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(sample: DataFrame, idf: np.ndarray, epochs: int = 3, alpha: float = 2.0, beta: float = 1.0,
          l1: float = 1e-4, l2: float = 1e-5, seed: int = 7) -> LanguageModel:
    """Fit on the rows of ``sample`` (text, lang), which the caller bounds.

    The update of the regularised leader keeps two sums per weight (``z`` and
    ``n``); a weight is zero while ``|z|`` is at most ``l1``.
    """
    rows = sample.mapInArrow(_sample_counts, "lang string, buckets binary, counts binary").collect()
    rows.sort(key=lambda r: (r.lang, bytes(r.buckets), bytes(r.counts)))
    languages = sorted({r.lang for r in rows}) or [UNDETERMINED]
    k = len(languages)
    docs = []
    for r in rows:
        found = np.frombuffer(r.buckets, "<u2")
        x = np.frombuffer(r.counts, "<u4") * idf[found]
        docs.append((found, x / max(x.sum(), 1e-12), languages.index(r.lang)))
    order = np.random.default_rng(seed).permutation(len(docs))
    # One document of each language comes last, so that every language is learned.
    _, first = np.unique([docs[i][2] for i in order], return_index=True)
    order = np.append(np.delete(order, first), order[first])
    n_held = min(len(docs) // 5, len(docs) - len(first))
    held, learned = order[:n_held], order[n_held:]
    z, n = np.zeros((ng.BUCKETS, k)), np.zeros((ng.BUCKETS, k))
    bias = np.zeros(k)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * l1 - z
        return np.where(np.abs(z) <= l1, 0.0, shrunk / ((beta * 1e-3 + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for i in learned:
            found, x, y = docs[i]
            w = weights(z[found], n[found])
            p = _softmax(x @ w + bias)
            p[y] -= 1
            g = x[:, None] * p
            grown = n[found] + g * g
            z[found] += g - (np.sqrt(grown) - np.sqrt(n[found])) / alpha * w
            n[found] = grown
            bias -= 0.05 * p
    final = weights(z, n)
    temperature = 1.0
    if len(held):
        logits = np.array([docs[i][1] @ final[docs[i][0]] + bias for i in held])
        y = np.array([docs[i][2] for i in held])
        loss = {t: -np.log(_softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean()
                for t in np.geomspace(0.05, 20, 61)}
        temperature = float(min(loss, key=loss.get))
    return LanguageModel(languages, idf.astype(np.float32), final.astype(np.float32), bias, temperature)


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, lang_pred and its calibrated probability ``score``.

    Texts that are NULL or hold no letter get ``und`` with a score of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few numbers per bucket

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        k = len(m.languages)
        table = np.column_stack([m.weights * m.idf[:, None], m.idf]).T.copy()
        names = np.array([*m.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            column = batch.column("text")
            lettered = np.array([bool(t and _LETTER.search(t)) for t in column.to_pylist()], bool)
            sums = np.zeros((k + 1, len(column)))
            for index, pieces in text_chunks(_lowered(column)):
                index = np.array(index)
                for buckets, of in _features(pieces):
                    for j in range(k + 1):
                        np.add.at(sums[j], index, np.bincount(of, table[j][buckets], minlength=len(pieces)))
            logits = (sums[:k] / np.maximum(sums[k], 1e-12)).T + m.bias
            p = _softmax(logits / m.temperature)
            best = np.where(lettered, p.argmax(axis=1), k)
            score = np.where(lettered, p.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                ["doc_id", "lang_pred", "score"])

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double")


def _share(sizes: list[int], total: int) -> int:
    """The most documents that each language may send, so that all together send ``total`` at most, but each one."""
    for k, size in enumerate(sorted(sizes)):
        share = total // (len(sizes) - k)
        if size > share:
            return max(1, share)
        total -= size
    return max(sizes, default=0)


def sample_of_languages(known: DataFrame) -> DataFrame:
    """At most ``SAMPLE_SIZE`` rows of ``known`` (doc_id, text, lang), some of every language.

    Each language sends the documents with the least id hashes, up to an even
    share; what rare languages leave of theirs goes to the others.
    """
    named = known.where(F.col("doc_id").isNotNull()).select("lang", "doc_id", F.xxhash64("doc_id").alias("hash"))
    sizes = {r.lang: r.n for r in named.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    share = _share(list(sizes.values()), SAMPLE_SIZE)
    # Hashes are spread evenly, so a bound somewhat above the share leaves few candidates to collect.
    wanted = share + 10 * int(share ** 0.5) + 50
    bounds = [(lang, min((1 << 63) - 1, (wanted << 64) // n - (1 << 63))) for lang, n in sizes.items()]
    bounds = known.sparkSession.createDataFrame(bounds, "lang string, bound long")
    found: dict[str, list] = {lang: [] for lang in sizes}
    for r in named.join(F.broadcast(bounds), "lang").where("hash <= bound").collect():
        found[r.lang].append((r.hash, r.doc_id))
    chosen = [(doc_id,) for of_lang in found.values() for _, doc_id in sorted(of_lang)[:share]]
    ids = known.sparkSession.createDataFrame(chosen, known.select("doc_id").schema)
    return known.select("doc_id", "text", "lang").join(F.broadcast(ids), "doc_id", "left_semi")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds of the stored ``lang``."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    known = docs.where(~held_out & F.col("lang").isNotNull())
    idf = inverse_document_frequencies(known)
    found = predict_language(docs, train(sample_of_languages(known), idf))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
