"""Ready-to-run jobs over the text tables: ``job(spark, data_dir) -> DataFrame``.

Each applies one operator to its whole table; ``data_dir`` holds
``documents.parquet``, ``pages.parquet`` and ``labels.parquet``. Vocabulary files
are taken from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.llm.byte_bpe import encoding_digest
from clicklens.llm.exact_copies import copy_digest
from clicklens.llm.language_model import score_documents
from clicklens.llm.main_text import extract_main_text
from clicklens.llm.near_copies import near_copy_digest
from clicklens.llm.packing import pack_documents
from clicklens.llm.phrases import collocations
from clicklens.llm.quality import quality_scores
from clicklens.llm.tables import read_table
from clicklens.llm.token_file import token_file_digest
from clicklens.llm.tokenize import tokenizer_path
from clicklens.llm.toxicity import toxicity_scores
from clicklens.llm.warc import archive_digest


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compact token ids, read them back, and describe each."""
    return token_file_digest(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the offending sentences."""
    return toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    return near_copy_digest(read_table(spark, data_dir, "documents"), words=2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 4096 ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"),
                          keep_ids=False)


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, repeated ones by reference, and describe the records read back."""
    return archive_digest(read_table(spark, data_dir, "pages"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usual the words of every document are after those before them, by all other documents."""
    return score_documents(read_table(spark, data_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by byte pairs and decode it again."""
    return encoding_digest(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which of each stays."""
    return copy_digest(read_table(spark, data_dir, "documents"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every document is written, as learned from labelled ones."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"))
