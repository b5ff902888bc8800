"""From raw documents to packed training rows, in stages.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, data_dir)`` and
returns a DataFrame, which is written as Parquet and read again as the ``docs`` of
the next.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream import session
from tickstream.llm import jobs, lines, packing, quality, similar
from tickstream.sources.tables import read_input


def drop_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove the documents that the quality classifier rejects."""
    trusted = read_input(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    rejected = quality.judge_documents(docs, trusted).where("NOT keep").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that stand on many sites; documents made of nothing else go altogether."""
    cleaned = lines.remove_boilerplate(docs)
    changed = F.col("lines_removed") > 0
    kept = cleaned.where(~changed | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("bigint"))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Rows that repeat an id and its text are kept once.  So are rows without id
    that share a text, unless a document with id has it: then they all go.
    """
    copies = similar.similar_groups(docs).where("component_id != doc_id").select("doc_id").distinct()
    named = docs.where("doc_id IS NOT NULL")
    texts = named.select(F.sha2("text", 256).alias("_text")).distinct()
    unnamed = docs.where("doc_id IS NULL").dropDuplicates(["text"]).join(texts, F.sha2("text", 256) == F.col("_text"), "left_anti")
    return named.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns).unionByName(unnamed.select(docs.columns))


def pack_rows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into rows of 4096 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_path(), jobs.END_ID)


STAGES = [
    ("quality classifier", drop_poor_text),
    ("line dedup", drop_boilerplate),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("best-fit packing", pack_rows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send ``documents`` through all stages; returns the packed pieces."""
    session.configure(spark)
    folder = session.run_dir(spark, "corpus")
    docs = read_input(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
