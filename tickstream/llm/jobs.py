"""The corpus jobs with their production settings.

Every job takes ``(spark, data_dir)``, reads whole tables from
``<data_dir>/<table>.parquet`` and returns a DataFrame.  The tokenizer's file is
looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream import session
from tickstream.llm import bitplanes, bpe, fingerprints, infilling, lines, neighbours, packing, quality, similar, text_scores, url_filter, vector_codes, warc
from tickstream.sources.tables import read_input

URL_RULES = [
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
]
TOKENIZER = "word_bpe_49k.json"
RANKS = "byte_bpe_50k.tiktoken"
END_ID = 1
QUERY_STEP = 20


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    session.configure(spark)
    session.shared_dir(spark)
    return read_input(spark, data_dir, table)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's url by the block and allow rules, aliases included."""
    return url_filter.judge_pages(_read(spark, data_dir, "pages"), url_filter.rules_table(spark, URL_RULES))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the documents labelled good, and judge all documents by their perplexity."""
    trusted = _read(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return quality.judge_documents(_read(spark, data_dir, "documents"), trusted)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that are at least 80 % alike, directly or through others."""
    return similar.similar_groups(_read(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read every record back through the index."""
    return warc.archive_pages(_read(spark, data_dir, "pages"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and estimate how alike they are."""
    return fingerprints.compare_with_edits(_read(spark, data_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take lines that stand on many sites out of all documents but the first."""
    return lines.remove_boilerplate(_read(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into rows of 4096 tokens."""
    return packing.pack_documents(_read(spark, data_dir, "documents"), tokenizer_path(), END_ID)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of ids and decoded text."""
    return bpe.round_trip(_read(spark, data_dir, "documents"), tokenizer_path())


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding."""
    return neighbours.nearest(_read(spark, data_dir, "embeddings"), F.col("id") % QUERY_STEP == 0)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files of compressed byte planes and read them back."""
    return bitplanes.store_documents(_read(spark, data_dir, "documents"), tokenizer_path(), END_ID)


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every document in three, move the middle to the end, and rebuild the text from that."""
    return infilling.digests(infilling.move_middles(_read(spark, data_dir, "documents")))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn codebooks from all embeddings and encode each in eight bytes."""
    return vector_codes.encode_vectors(_read(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a language model from nine tenths of the documents and score all of them."""
    return text_scores.score_texts(_read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
