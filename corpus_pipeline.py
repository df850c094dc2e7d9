"""Clean and pack the ``documents`` table for training.

Each stage takes the session, the documents so far and the folder of the input tables, and returns the documents
that it keeps, with the columns of ``documents``.  The last one returns packed sequences.  ``run`` stores every
stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.byte_classifier import read_training_labels, score_quality
from tidemark.llm.decontamination import contaminated
from tidemark.llm.documents import read_documents
from tidemark.llm.line_templates import drop_boilerplate
from tidemark.llm.packing import pack_texts
from tidemark.llm.set_join import similar_groups
from tidemark.llm.tokens import tokenizer_path
from tidemark.session import cut_lineage

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3."""
    return score_quality(docs.select(COLUMNS), read_training_labels(spark, sf_dir)).where("score >= 0.3").select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take boilerplate lines out of texts; ``n_chars`` follows.  Documents that held nothing else go."""
    cleaned = drop_boilerplate(docs.select(COLUMNS))
    changed = F.col("dropped_lines") > 0
    kept = cleaned.where(~changed | (F.col("text") != ""))
    return kept.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents connected by a Jaccard similarity of 0.8 keep the one with the smallest id.

    Rows without an id or without words stay, as nothing is known to be like them.  A repeated row is kept once.
    """
    groups = similar_groups(docs)
    removed = groups.where("doc_id != component_id").select("doc_id").distinct()
    rest = docs.select(COLUMNS).join(removed, "doc_id", "left_anti")
    return rest.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).unionByName(rest.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.select(COLUMNS).join(cut_lineage(found.select("doc_id").distinct()), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 1024."""
    return pack_texts(docs, tokenizer_path("byte_bpe_50k.json"), 1024, end_id=0)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
