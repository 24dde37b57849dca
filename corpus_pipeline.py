"""Prepares a text corpus for training: five stages, each over all that the one before kept.

Every stage takes the session, the documents and the folder of tables, and returns the documents
that stay; the last returns them as token ids. Between stages the documents are Parquet files in
the cluster's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import byte_bpe, decontaminate, exact_dedup, simhash, toxicity
from tarmac.llm.staging import used_up
from tarmac.session import new_work_dir, remove_own_folder
from tarmac.tables import read_table


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't in ``gone``. Documents without an id stay."""
    return docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents with toxic language."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, read_table(spark, tables_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the largest doc_id of each group of equal texts."""
    return _without(docs, exact_dedup.deduplicate(docs).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the least doc_id of each group of near-duplicates."""
    return _without(docs, simhash.near_duplicates(docs).where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold benchmark items, also with other numbers, names and units."""
    return _without(docs, decontaminate.contaminated(docs, read_table(spark, tables_dir, "benchmark")).where("telling"))


def encode_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, n_tokens, ids and n_bytes (of the text that the ids decode to)."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", F.octet_length("decoded").cast("bigint").alias("n_bytes")
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_text),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order over the table of documents. What a stage wrote for itself goes when its documents are
    written, and those go when the next stage's are; only the last stage's table stays."""
    docs, read = read_table(spark, tables_dir, "documents"), None
    for name, stage in STAGES:
        written = new_work_dir(spark, name)
        with used_up(spark):
            kept = stage(spark, docs, tables_dir)
            kept.write.parquet(f"{written}/{name}")
        docs = spark.read.schema(kept.schema).parquet(f"{written}/{name}")
        if read:
            remove_own_folder(spark, read)
        read = written
    return docs
