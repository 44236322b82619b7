"""Shared helpers: narrowing inputs, storing intermediate tables, batching texts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sinks.tables import work_root

# Texts are handed to numpy in groups of about this many bytes.
CHUNK_BYTES = 1 << 20


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, so that further columns can never clash with an operator's own."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def stored(df: DataFrame, what: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    This cuts the lineage: later stages read files that survive a lost
    executor, and several consumers see the same rows. Every call writes a new
    folder, so results of other runs are never picked up.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/llm/{what}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[list[int], list[bytes]]]:
    """Group texts into chunks of about ``limit`` bytes: (index of each piece's text, pieces).

    A text longer than ``limit`` is cut at white space (or at ``limit`` where
    there is none) into several pieces of the same index.
    """
    index: list[int] = []
    pieces: list[bytes] = []
    size = 0
    for i, text in enumerate(texts):
        start = 0
        while start < len(text) or start == 0:
            end = len(text)
            if end - start > limit:
                end = start + limit
                space = text.rfind(b" ", start + 1, end)
                end = space if space > 0 else end
            index.append(i)
            pieces.append(text[start:end])
            size += end - start
            start = end or 1
            if size >= limit:
                yield index, pieces
                index, pieces, size = [], [], 0
    if pieces:
        yield index, pieces


def binary_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column, NULL as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def as_array(data: bytes, dtype: str) -> np.ndarray:
    return np.frombuffer(data, dtype=dtype)


def stored_by(df: DataFrame, what: str, key: str) -> DataFrame:
    """Like ``stored``, but bucketed by ``key``, so that joins and groups on it need no shuffle."""
    spark = df.sparkSession
    name = f"{what}_{uuid.uuid4().hex}"
    (df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
     .option("path", f"{work_root(spark)}/llm/{name}").format("parquet").saveAsTable(name))
    return spark.table(name)
