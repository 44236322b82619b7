"""From raw documents to packed training sequences, in stages that each write their result.

``STAGES`` lists (name, function). A function takes (spark, docs, tables_dir)
and returns the documents that go on, with the columns of ``documents``; the
last one returns where each piece of each document lies in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import packing, quality_classifier, quality_rules, simhash, suffix_dedup
from touchline.llm.common import documents, stored
from touchline.llm.tokenizers import tokenizer_file


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the stored labels."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = quality_classifier.train(quality_classifier.sample_of_labels(docs, labels))
    scored = quality_classifier.score_quality(docs, model, out="_quality")
    return scored.where(F.col("_quality") >= quality_classifier.KEEP_FROM).drop("_quality")


def apply_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike their language."""
    return quality_rules.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur in earlier text; a document without any text left stays as an empty one."""
    cut = suffix_dedup.remove_repeats(docs, whole_characters=True)
    text = F.col("kept").cast("string")
    new = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[new.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.packed_documents(docs, tokenizer_file(packing.VOCABULARY))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", apply_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read again."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
