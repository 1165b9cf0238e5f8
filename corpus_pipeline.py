"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the one
before kept, stored as Parquet, and all but the last return the columns of
``documents`` unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.llm.exact_copies import drop_copies
from clicklens.llm.near_copies import drop_near_copies
from clicklens.llm.packing import pack_documents
from clicklens.llm.tables import read_table, stored
from clicklens.llm.tokenize import tokenizer_path
from clicklens.llm.toxicity import drop_toxic, train


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on all labels finds toxic."""
    return drop_toxic(docs, train(docs, read_table(spark, sf_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that are equal but for white space."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that share 80 % of their runs of five words."""
    return drop_near_copies(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of what is left, packed into sequences of 4096."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [("toxicity", without_toxic), ("exact copies", without_copies), ("near copies", without_near_copies),
          ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
