"""Byte-level BPE encoding and decoding of whole tables of texts.

Texts repeat the same words over and over, so each distinct word is encoded
once for the whole table:

1. Each block of documents (about ``BLOCK_BYTES`` of text) is split into words.
   The block keeps its distinct words and, for each document, the word number at
   every position.
2. The distinct words of all blocks are shuffled by word and encoded, each once.
3. The token ids go back to the blocks that use the word, where documents are
   put together again by position.

Words travel in compressed lists, one for each block and group of words,
instead of one row each. Decoding looks up the bytes of every token id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import documents, id_and_text, stored_by
from touchline.llm.tokenizers import runs, split_text, take_runs, token_bytes, tokenizer_file, word_encoder

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
BLOCK_BYTES = 10 << 20
# A list of words or tokens of one block: ``values`` end to end, and each one's length.
_LIST = "values binary, value_sizes binary, lengths binary"


def _packed(data: bytes) -> bytes:
    return pa.compress(data, codec="zstd", asbytes=True)


def _pack_list(parts: list[bytes]) -> dict:
    values = b"".join(parts)
    lengths = np.fromiter(map(len, parts), "<u4", len(parts)).tobytes()
    return {"values": _packed(values), "value_sizes": np.array([len(values), len(lengths)], "<u8").tobytes(),
            "lengths": _packed(lengths)}


def _unpack_list(values: bytes, sizes: bytes, lengths: bytes) -> list[bytes]:
    n_values, n_lengths = np.frombuffer(sizes, "<u8").tolist()
    data = pa.decompress(values, n_values, codec="zstd", asbytes=True)
    ends = np.cumsum(np.frombuffer(pa.decompress(lengths, n_lengths, codec="zstd", asbytes=True), "<u4")).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def _blocks(groups: int):
    """Split texts into words: rows of word lists (``part`` from 0) and of documents (``part`` -1)."""
    def flush(block: int, ids: list, places: list[np.ndarray], words: dict[str, int]) -> Iterator[pa.RecordBatch]:
        rows = []
        by_part: list[list[bytes]] = [[] for _ in range(groups)]
        order = np.empty(len(words), np.uint32)
        encoded = [w.encode("utf-8", "surrogatepass") for w in words]
        parts = [zlib.crc32(w) % groups for w in encoded]
        for w, p in zip(encoded, parts, strict=True):
            by_part[p].append(w)
        # Words are renumbered in the order in which their lists are joined again.
        order[np.argsort(parts, kind="stable")] = np.arange(len(words), dtype=np.uint32)
        for part, listed in enumerate(by_part):
            if listed:
                rows.append({"block": block, "part": part, "doc_id": None, **_pack_list(listed)})
        for doc_id, found in zip(ids, places, strict=True):
            data = order[found].astype("<u4").tobytes()
            rows.append({"block": block, "part": -1, "doc_id": doc_id, "values": _packed(data),
                         "value_sizes": np.array([len(data), 0], "<u8").tobytes(), "lengths": b""})
        for at in range(0, len(rows), 1000):
            yield pa.RecordBatch.from_pylist(rows[at:at + 1000], schema=_block_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        ids, places, words, size = [], [], {}, 0
        for batch in batches:
            # One text at a time: a list of them all would double the memory of a batch.
            for doc_id, value in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                text = value.as_py()
                found = split_text(text or "")
                ids.append(doc_id.as_py())
                places.append(np.fromiter((words.setdefault(w, len(words)) for w in found), np.uint32, len(found)))
                size += len(text or "")
                if size >= BLOCK_BYTES:
                    yield from flush(block, ids, places, words)
                    block, ids, places, words, size = block + 1, [], [], {}, 0
        if ids:
            yield from flush(block, ids, places, words)

    return run


_block_schema = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("doc_id", pa.int64()),
                           ("values", pa.binary()), ("value_sizes", pa.binary()), ("lengths", pa.binary())])


def _encode_lists(vocabulary: str):
    """Encode word lists; rows arrive sorted by ``part``, and each word belongs to one part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(vocabulary).encode_ordinary_batch
        known: dict[bytes, bytes] = {}
        current = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != current:
                    known, current = {}, row["part"]
                words = _unpack_list(row["values"], row["value_sizes"], row["lengths"])
                new = [w for w in words if w not in known]
                texts = [w.decode("utf-8", "surrogatepass") for w in new]
                known.update(zip(new, (np.array(x, "<u4").tobytes() for x in encode(texts, num_threads=1)), strict=True))
                yield pa.RecordBatch.from_pylist(
                    [{"block": row["block"], "part": current, **_pack_list([known[w] for w in words])}],
                    schema=_encoded_schema)

    return run


_encoded_schema = pa.schema([f for f in _block_schema if f.name != "doc_id"])


def _put_together(docs: pa.Table, lists: pa.Table) -> pa.Table:
    """Token ids of the documents of one block."""
    parts: list[bytes] = []
    for row in lists.sort_by("part").to_pylist():
        parts += _unpack_list(row["values"], row["value_sizes"], row["lengths"])
    values, starts, lengths = runs(parts, "<u4")
    ids = []
    for data, sizes in zip(docs.column("values").to_pylist(), docs.column("value_sizes").to_pylist(), strict=True):
        places = pa.decompress(data, int(np.frombuffer(sizes, "<u8")[0]), codec="zstd", asbytes=True)
        ids.append(take_runs(values, starts, lengths, np.frombuffer(places, "<u4")).tobytes())
    return pa.table({"doc_id": docs.column("doc_id"), "ids": pa.array(ids, pa.binary())})


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` of each row of ``docs`` (integer doc_id, text; other columns are ignored).

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers;
    NULL and empty texts have none. ``vocabulary`` is the path of a rank file.
    """
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored_by(id_and_text(docs).mapInArrow(
        _blocks(groups), f"block long, part int, doc_id long, {_LIST}"), "word_blocks", "block")
    encoded = (blocks.where("part >= 0").drop("doc_id").repartition("part").sortWithinPartitions("part")
               .mapInArrow(_encode_lists(vocabulary), f"block long, part int, {_LIST}"))
    return (blocks.where("part < 0").groupBy("block").cogroup(encoded.groupBy("block"))
            .applyInArrow(_put_together, "doc_id long, ids binary"))


def decode(encoded: DataFrame, vocabulary: str, out: str = "decoded") -> DataFrame:
    """Add ``out``, the bytes that the token ids in the column ``ids`` stand for."""
    kept = [c for c in encoded.columns if c != out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, starts, lengths = runs(token_bytes(vocabulary), "u1")
        # Small slices keep the memory of a task low, whatever the size of a batch.
        for batch in (b.slice(at, 200) for b in batches for at in range(0, len(b), 200)):
            texts = [take_runs(values, starts, lengths, np.frombuffer(ids or b"", "<u4")).tobytes()
                     for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.binary())],
                                             [*kept, out])

    source = encoded.select(*kept)
    return source.mapInArrow(run, source.withColumn(out, F.lit(None).cast("binary")).schema)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every stored document, decode it again, and report digests of both."""
    vocabulary = tokenizer_file(VOCABULARY)
    both = decode(encode(documents(spark, tables_dir), vocabulary), vocabulary)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
