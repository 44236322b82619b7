"""Byte-pair encoders of single words, and vector helpers for runs of token ids.

Tokenizer files lie in a folder that callers name; by default the environment
variable ``TOKENIZER_DIR`` gives it. Tasks open the files themselves, so the
folder must exist on every machine.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import regex
import tiktoken

# How the byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
split_text = regex.compile(SPLIT_PATTERN).findall


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=4)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of each token of a rank file, by token id."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


def _encoder(path: str, pattern: str) -> tiktoken.Encoding:
    ranks = {token: i for i, token in enumerate(token_bytes(path)) if token}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


@functools.lru_cache(maxsize=4)
def word_encoder(path: str) -> tiktoken.Encoding:
    """Encoder that takes each text as one word, without splitting it."""
    return _encoder(path, r"(?s:.+)")


@functools.lru_cache(maxsize=4)
def text_encoder(path: str) -> tiktoken.Encoding:
    """Encoder that splits a text into words first."""
    return _encoder(path, SPLIT_PATTERN)


def take_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``values[starts[p]:starts[p] + lengths[p]]`` for each ``p`` in ``picks``."""
    n = lengths[picks]
    before = np.cumsum(n) - n
    return values[np.repeat(starts[picks] - before, n) + np.arange(n.sum())]


def runs(parts: list[bytes], dtype: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay ``parts`` end to end: their values, and where each part starts and how long it is."""
    values = np.frombuffer(b"".join(parts), dtype=dtype)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // values.itemsize
    return values, np.cumsum(lengths) - lengths, lengths
