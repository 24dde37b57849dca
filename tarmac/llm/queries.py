"""The corpus jobs over a folder of tables: documents, labels, benchmark and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    byte_bpe,
    decontaminate,
    exact_dedup,
    language_id,
    periodic_runs,
    pii,
    quality,
    repeated_passages,
    similar_vectors,
    simhash,
    token_counts,
    toxicity,
    whitening,
)
from tarmac.llm.text import id_remainder
from tarmac.tables import read_table

#: Tokens that fit into one training sequence.
CONTEXT_TOKENS = 1024


def _held_out(divisor: int, remainder: int) -> Column:
    """Documents that a model doesn't learn from, by a checksum of the id. False for a null id."""
    return F.coalesce(id_remainder("doc_id", divisor) == remainder, F.lit(False))


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, from a model that hasn't seen a fifth of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = quality.fit(docs, labels.where(~_held_out(5, 0)), metadata=("n_chars",))
    return quality.score(docs, model).select("doc_id", _held_out(5, 0).alias("held_out"), "score", "predicted")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and a digest of what the patterns find, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = pii.find(docs, pii.fit(docs))
    base = F.filter("spans", lambda s: s["base"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def toxic_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected severity and the grade of toxic language in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return toxicity.grade(docs, toxicity.fit(docs, read_table(spark, tables_dir, "labels")))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    found = exact_dedup.deduplicate(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of every document and its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens every document has, and whether that is more than one training sequence holds."""
    docs = read_table(spark, tables_dir, "documents")
    counted = token_counts.count_tokens(docs, _tokenizer(tokenizer_dir, "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items or re-parameterised copies of them."""
    return decontaminate.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur earlier in the corpus."""
    left = repeated_passages.remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: the number of ids, and digests of the ids and the decoded bytes."""
    ranks = byte_bpe.read_ranks(_tokenizer(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    decoded = byte_bpe.decode(byte_bpe.encode(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from a model that hasn't seen a third of them."""
    docs = read_table(spark, tables_dir, "documents")
    found = language_id.identify(docs, language_id.fit(docs.where(~_held_out(3, 1))))
    return found.select("doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every vector, how many others of its label point the same way, and its group of near-duplicates."""
    return similar_vectors.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the leading principal components, each scaled to unit variance; a row for each component."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """For every document its runs of repeated words: how many, the one that repeats most often, and digests of
    all runs and of the text without the repeats."""
    often = F.aggregate(
        "runs",
        F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
        lambda most, r: F.when(most.isNull() | (r["length"] * most["period"] > most["length"] * r["period"]), r).otherwise(most),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return periodic_runs.collapse_runs(docs).withColumn("most", often).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
