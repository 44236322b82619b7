"""Document fingerprints as Merkle trees: equality by the root, edits by the branches that differ.

A text is cut into sections (separated by blank lines), these into paragraphs
(lines), and these into passages (sentences, cut further where they are long).
Passages are hashed; the hash of a paragraph covers its passages' hashes, that
of a section its paragraphs', and the root all sections'. Every character
belongs to one passage, so equal roots mean equal texts.

The fingerprint is one string: the root, then the tree's leaves with ``;``
before each section, ``,`` between paragraphs and ``.`` between passages. All
functions are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import documents, id_and_text

_SECTION = "(?<=\\n)(?=[ \\t\\r]*\\n)"
_PARAGRAPH = "(?<=\\n)(?=.)"
_PASSAGE = "(?s)[^.!?\\n]{1,120}[.!?\\n]*|[.!?\\n]+"
_ROOT_LENGTH = 32


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; NULL counts as an empty text."""
    def paragraph(p: Column) -> Column:
        return F.transform(F.regexp_extract_all(p, F.lit(_PASSAGE), F.lit(0)), lambda x: F.xxhash64(x))

    def section(s: Column) -> Column:
        return F.transform(F.split(s, _PARAGRAPH), paragraph)

    tree = F.transform(F.split(F.coalesce(text, F.lit("")), _SECTION), section)

    def rendered(t: Column) -> Column:
        leaves = F.transform(t, lambda s: F.array_join(F.transform(s, lambda p: F.array_join(
            F.transform(p, lambda x: F.right(F.lpad(F.hex(x), 16, "0"), F.lit(8))), ".")), ","))
        # Two hashes with different seeds per section make a root of 128 bits.
        nodes = F.transform(t, lambda s: F.concat_ws(":", *[
            F.hex(F.xxhash64(F.lit(seed), F.transform(s, lambda p: F.xxhash64(F.lit(seed), F.size(p), p))))
            for seed in (1, 2)]))
        return F.concat(F.md5(F.array_join(nodes, "/")), F.lit(";"), F.array_join(leaves, ";"))

    # Bound to a variable, so that the tree is built once.
    return F.get(F.transform(F.array(tree), rendered), F.lit(0))


def _passages(fp: Column) -> Column:
    return F.array_distinct(F.split(F.substring(fp, _ROOT_LENGTH + 2, 2**31 - 1), "[;,.]"))


def likeness(a: Column, b: Column) -> Column:
    """Share of passages that two fingerprints have in common, from 0 to 1 (equal roots: 1)."""
    shared = F.size(F.array_intersect(_passages(a), _passages(b)))
    return F.when(F.left(a, F.lit(_ROOT_LENGTH)) == F.left(b, F.lit(_ROOT_LENGTH)), 1.0).otherwise(
        2.0 * shared / (F.size(_passages(a)) + F.size(_passages(b))))


def lost_paragraphs(a: Column, b: Column) -> Column:
    """Section and paragraph numbers, from 0, of the paragraphs in fingerprint ``a`` that ``b`` lacks.

    Branches are matched by their hashes, wherever they stand, so an inserted
    paragraph does not make those after it differ. Sections that ``b`` has as well
    are skipped whole. What only moved or is repeated is not lost.
    """
    def branches(fp: Column, marks: str) -> Column:
        return F.split(F.substring(fp, _ROOT_LENGTH + 2, 2**31 - 1), marks)

    def without(marks: str) -> Column:
        return F.array_except(branches(a, marks), branches(b, marks))

    place = "struct<section:int,paragraph:int>"

    def lost(gone: Column) -> Column:
        def paragraphs(s: Column, i: Column) -> Column:
            found = F.transform(F.split(s, ","), lambda p, j: F.when(
                F.array_contains(gone["paragraphs"], p), F.struct(i.alias("section"), j.alias("paragraph"))))
            return F.when(F.array_contains(gone["sections"], s), F.filter(found, lambda x: x.isNotNull())).otherwise(
                F.array().cast(f"array<{place}>"))
        return F.flatten(F.transform(branches(a, ";"), paragraphs))

    # Bound to a variable, so that the differences are worked out once.
    both = F.struct(without(";").alias("sections"), without("[;,]").alias("paragraphs"))
    return F.get(F.transform(F.array(both), lost), F.lit(0))


def _slice(bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are smaller than doc_id, by binary search."""
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    listed = F.lit(bounds) if bounds else F.array().cast("array<bigint>")
    return F.aggregate(F.array(*map(F.lit, steps or [0])), F.lit(0), lambda at, step: F.when(
        F.get(listed, at + step - 1) < F.col("doc_id"), at + step).otherwise(at))


def with_next_document(docs: DataFrame) -> DataFrame:
    """Add ``next_text``: the text of the document with the next smaller id, after the last the first.

    Ids are cut into slices of equal size, so texts are shuffled once and no task
    orders them all. Only the last document of a slice looks across its border.
    Rows that share an id follow each other, the greatest text first. A row
    without an id has an empty next text.
    """
    spark = docs.sparkSession
    named = docs.where(F.col("doc_id").isNotNull())
    # Several slices per partition even out what falls together by hashing.
    n = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = named.agg(F.percentile_approx("doc_id", [k / n for k in range(1, n)] or [0.5])).first()[0]
    sliced = named.withColumn("slice", _slice(sorted(set(found or []))))

    # The first document of each slice follows the last one of the slice above.
    tops = sliced.groupBy("slice").agg(F.max("doc_id").alias("top"))
    below = Window.orderBy("slice")
    borders = tops.select("slice", F.coalesce(
        F.lag("top").over(below), F.max("top").over(below.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing))).alias("doc_id"))
    # Two numbers per slice, so this side is small at any scale.
    texts = named.join(F.broadcast(borders), "doc_id").groupBy("slice").agg(
        F.max(F.coalesce("text", F.lit(""))).alias("border_text"))
    descending = Window.partitionBy("slice").orderBy(F.desc("doc_id"), F.desc("text"))
    linked = sliced.select("doc_id", "text", "slice", F.lead(F.coalesce("text", F.lit(""))).over(descending)
                           .alias("next_text")).join(texts, "slice", "left")
    unnamed = docs.where(F.col("doc_id").isNull()).select("doc_id", "text", F.lit("").alias("next_text"))
    return linked.select("doc_id", "text", F.coalesce("next_text", "border_text").alias("next_text")).unionByName(unnamed)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, and the text with its second half replaced by the start of the next one.

    ``removed`` and ``added`` locate the edit: paragraphs of the text that are not in the edited one, and the reverse.
    """
    text = F.coalesce("text", F.lit(""))
    joined = with_next_document(id_and_text(docs)).select(
        "doc_id", text.alias("text"), "next_text", F.length(text).cast("long").alias("n_chars"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substring("next_text", F.lit(1), half))
    prints = joined.withColumn("edited", edited).select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"), fingerprint(F.col("edited")).alias("edited_fingerprint"),
        fingerprint(F.col("next_text")).alias("next_fingerprint"))
    own, edited = F.col("fingerprint"), F.col("edited_fingerprint")
    return prints.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                         likeness(own, edited).alias("near_edited"),
                         likeness(own, F.col("next_fingerprint")).alias("near_next"),
                         lost_paragraphs(own, edited).alias("removed"), lost_paragraphs(edited, own).alias("added"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints and likenesses of every stored document."""
    return edited_fingerprints(documents(spark, tables_dir))
