"""From raw documents to training tokens, in five stages.

Low-quality documents go, repeated lines and near duplicates stay once, the sources are
mixed to their target weights, and the rest becomes tokens.  Each stage is written to a
table that the next one reads, so a lost machine costs only the work of the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dunlin.llm import bpe, line_dedup, mixing, quality_model, simhash
from dunlin.llm.tables import read_table, stage


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality_model.drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def keep_lines_once(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier one, exactly or nearly."""
    return line_dedup.drop_repeated_lines(docs)


def keep_documents_once(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or shorten the sources so that their tokens follow the target weights."""
    return mixing.mix_sources(docs).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each text and the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.decode(bpe.encode(docs, path), path)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", keep_lines_once),
    ("near-duplicate documents", keep_documents_once),
    ("source mixing", mix),
    ("token encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
