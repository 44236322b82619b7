"""Spelling variants of words, found in a permuterm index.

A word with an end marker is written in all its rotations, so that every place
of the word comes last once: ``cat|`` gives ``at|c``, ``t|ca``, ``|cat`` and
``cat|``. Two words that differ by one replaced letter have rotations that
differ in their last letter alone; a word that lacks one letter of another is
that rotation without its last letter. Sorted by what comes before the edited
letter, the rotations of all near words therefore lie side by side. A scan over
these groups gives each word its number of near words and the commonest of them,
without writing out pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.common import binary_texts, stored

LETTERS = "A-Za-zÀ-ÿ"
MIN_CHARS = 5
MIN_COUNT = 3
MARKER = "|"
_RUN = re.compile(f"[{LETTERS}]+")
_PIECE_CHARS = 1 << 20
# Distinct words that a task counts before it hands the counts on.
_WORDS_AT_ONCE = 200_000


def run_pieces(text: str) -> Iterator[str]:
    """Cut a long text into pieces of about a million characters, never inside a run of letters."""
    start = 0
    while len(text) - start > _PIECE_CHARS:
        end = start + _PIECE_CHARS
        inside = _RUN.match(text, end)
        end = inside.end() if inside else end
        yield text[start:end]
        start = end
    yield text[start:]


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of all runs of letters in ``text``, with A-Z in lower case.

    Words of fewer than ``min_chars`` characters or ``min_count`` occurrences are
    left out. A NULL text has no words. Other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            words = [w for w in counts if len(w) >= min_chars]
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for data in binary_texts(batch.column("text")):
                # Lower-casing bytes changes A-Z alone.
                for piece in run_pieces(data.lower().decode("utf-8", "replace")):
                    counts.update(_RUN.findall(piece))
                    if len(counts) >= _WORDS_AT_ONCE:
                        yield rows()
                        counts.clear()
        yield rows()

    found = docs.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _rotations(word: Column) -> Column:
    """Every rotation as (``prefix``, ``whole``, ``once``).

    ``whole`` rotations stand for the word as it is. The others leave out their
    last letter, the edited one; ``once`` marks the first letter of each run of
    equal letters, since leaving out any letter of a run gives the same word.
    """
    size = F.char_length(word)
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        F.concat(word.substr(i + 1, size), F.lit(MARKER), word.substr(F.lit(1), i)).alias("prefix"),
        F.lit(True).alias("whole"), F.lit(False).alias("once")))
    cut = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        F.concat(word.substr(i + 1, size), F.lit(MARKER), word.substr(F.lit(1), i - 1)).alias("prefix"),
        F.lit(False).alias("whole"),
        ((i == 1) | (word.substr(i, F.lit(1)) != word.substr(i - 1, F.lit(1)))).alias("once")))
    return F.concat(whole, cut)


def near_words(words: DataFrame) -> DataFrame:
    """Per word with near words: ``word``, their number ``n_near`` and the commonest one, ``best`` and ``best_n``.

    ``words`` has one row per non-empty ``word`` with its count ``n``. Words are
    near if one inserted, deleted or replaced character tells them apart. Of
    equally common ones the first in code-point order is the best.
    A group holds at most one word per character of the alphabet, and one more.
    """
    turned = words.select("word", "n", F.inline(_rotations(F.col("word"))))
    group = Window.partitionBy("prefix")
    ordered = group.orderBy(F.desc("n"), "word")
    entry = F.struct((-F.col("n")).alias("rank"), F.col("word").alias("best"))
    scanned = turned.select(
        "word", "whole", "once",
        F.sum(F.when(~F.col("whole"), 1).otherwise(0)).over(group).alias("cut_words"),
        F.sum(F.col("once").cast("int")).over(group).alias("once_words"),
        F.max("whole").over(group).alias("has_whole"),
        F.row_number().over(ordered).alias("place"),
        F.first(entry).over(ordered).alias("first"), F.lead(entry).over(ordered).alias("next"))
    others = F.when(F.col("whole"), F.col("once_words")).otherwise(
        F.col("cut_words") - 1 + (F.col("once") & F.col("has_whole")).cast("int"))
    other = F.when(F.col("place") == 1, F.col("next")).otherwise(F.col("first"))
    found = scanned.select("word", others.alias("others"), other.alias("other")).where("other IS NOT NULL")
    return found.groupBy("word").agg(F.sum("others").alias("n_near"), F.min("other").alias("top")).select(
        "word", "n_near", F.col("top.best").alias("best"), (-F.col("top.rank")).alias("best_n"))


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each ``word`` to the last one: ``word``, ``root``.

    Every step at least doubles the count, so chains are short, and each round
    doubles the length followed.
    """
    current = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = current.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(current.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "word-roots")
        current = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return current


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """The usual form of each word of ``words`` (``word``, ``n``).

    A word's ``form`` is its commonest near word, if that is at least ``times``
    (2 or more) as common, else NULL; ``root`` is where following the forms ends.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Rows
    without a word are left out; repeated words must be summed before.
    """
    words = stored(words.where("word <> ''").select("word", "n"), "words")
    usual = F.col("best_n") >= times * F.col("n")
    formed = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best")).alias("form"), F.when(usual, F.col("best_n")).alias("form_n")), "word-forms")
    return formed.join(roots(formed.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
