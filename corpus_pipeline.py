"""From raw documents to token ids: the stages that prepare a training corpus.

``STAGES`` lists (name, function); each function takes (spark, docs, sf_dir) and
returns the documents that the next one works on.  ``run`` applies them to the
table documents in a folder and stores every stage's result before the next.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import bpe, copies, decontaminate, lines, quality
from hirescope.llm.storage import sized, stored

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality discriminant, fitted to the table labels, doesn't reject."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, model).where("quality_score >= 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand in others; one that loses all its text goes."""
    left = lines.remove_repeated_lines(docs).where("n_removed = 0 or length(trim(text)) > 0")
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies, that with the smallest doc_id.

    Rows are told apart by a number of their own, so a repeated row goes, and
    different texts under one doc_id all stay.  Texts without words have no copies.
    """
    row = "row_" + uuid.uuid4().hex
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = copies.similar_documents(rows.select(F.col(row).alias("doc_id"), "text")).where("n_shingles > 0")
    members = stored(groups.select(F.col("doc_id").alias(row), "component_id").join(rows.select(row, "doc_id"), row), "copies")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = members.groupBy("component_id").agg(F.min(rank)[row].alias(row))
    # Few rows go as a rule; joined by their numbers alone, the texts that stay aren't shuffled.
    others = sized(stored(members.join(first, row, "left_anti").select(row), "other-copies"))
    return rows.join(others, row, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the table benchmark."""
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(stored(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids, n_tokens) of every document, by the vocabulary in the folder TOKENIZER_DIR."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return bpe.encode(docs, ranks).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the prepared corpus in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
