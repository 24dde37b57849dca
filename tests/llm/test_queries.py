"""The corpus jobs over a folder of tables, and the pipeline: their columns and digests against plain computations."""

import base64
import hashlib
import os
import re
import struct
import zlib

import pytest
import tiktoken

import corpus_pipeline
from tarmac.llm import queries, staging, toxicity
from tarmac.llm.simhash import fingerprint
from tarmac.tables import read_table
from tests.conftest import tables_dir
from tests.llm.test_content import _plain_spans

KINDS = ("email", "ip", "card", "phone")


@pytest.fixture(scope="module")
def texts(spark):
    return {r["doc_id"]: r["text"] or "" for r in read_table(spark, tables_dir("odd"), "documents").select("doc_id", "text").collect()}


def rows(job, spark):
    return {r["doc_id"]: r for r in job(spark, tables_dir("odd")).collect()}


def digest(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_personal_data(spark, texts):
    got = rows(queries.personal_data, spark)
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        base = _plain_spans(text)
        written = [f"{KINDS[k]}:{a}:{b}" for a, b, k in base]
        assert got[i]["base_sha256"] == digest(",".join(written))
        assert [got[i][f"n_{kind}"] for kind in KINDS] == [sum(k == n for _, _, k in base) for n in range(4)]
        assert set(written) <= set(got[i]["spans"].split(",")) or not written


def test_exact_copies_and_fingerprints(spark, texts):
    copies, prints = rows(queries.exact_duplicates, spark), rows(queries.near_duplicates, spark)
    lower = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t) for i, t in texts.items()}
    groups = {}
    for i, t in lower.items():
        groups.setdefault(t, []).append(i)
    for i, t in lower.items():
        same = groups[t]
        assert tuple(copies[i]) == (i, max(same), len(same), i == max(same), digest(t))
        assert prints[i]["fingerprint"] == f"{fingerprint(texts[i]) % 2**64:016x}" and prints[i]["component_id"] <= min(same)


def test_tokens(spark, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encode = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    counted, coded = rows(queries.document_tokens, spark), rows(queries.byte_bpe_round_trip, spark)
    for i, text in texts.items():
        ids = encode(text)
        assert tuple(coded[i]) == (i, len(ids), digest(struct.pack(f"<{len(ids)}I", *ids)), digest(text))
        assert tuple(counted[i]) == (i, len(text.encode()), len(ids), len(ids) > 1024)


def test_models_are_judged_on_documents_they_have_not_seen(spark, texts):
    good, language = rows(queries.document_quality, spark), rows(queries.document_language, spark)
    for i, text in texts.items():
        assert good[i]["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and good[i]["predicted"] == (good[i]["score"] >= 0.3)
        assert language[i]["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert (language[i]["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", text))
    table = read_table(spark, tables_dir("sf0.1"), "documents")
    labels = read_table(spark, tables_dir("sf0.1"), "labels").where("toxic is not null")
    held_out = {r["doc_id"]: r["toxic"] for r in labels.where("crc32(cast(cast(doc_id as string) as binary)) % 5 = 0").collect()}
    model = toxicity.fit(table, labels.where("crc32(cast(cast(doc_id as string) as binary)) % 5 > 0"))
    found = {r["doc_id"]: r["toxic"] for r in toxicity.grade(table.join(labels.select("doc_id"), "doc_id"), model).collect()}
    toxic, clean = ([found[i] for i, t in held_out.items() if t == x] for x in (1, 0))
    assert sum(toxic) >= 0.85 * len(toxic) and sum(clean) <= 0.01 * len(clean)


def test_other_jobs_return_every_document(spark, texts):
    for job in (queries.toxic_language, queries.repeated_passage_removal, lambda s, d: queries.periodic_run_report(read_table(s, d, "documents"))):
        assert rows(job, spark).keys() == texts.keys()
    assert rows(queries.benchmark_contamination, spark).keys() <= texts.keys()
    vectors = read_table(spark, tables_dir("odd"), "embeddings").count()
    assert queries.similar_embeddings(spark, tables_dir("odd")).count() == vectors
    assert queries.whitened_embeddings(spark, tables_dir("odd")).where("component = 1").count() <= vectors


# Made-up documents: a toxic one isn't among them, since too few labels give no model.
CORPUS = [
    (1, "The old mill by the river turned its wheel all night long"), (2, "the old MILL by the river turned its wheel all night long"),
    (3, None), (4, ""), (5, "What is the name of the tall tower in the middle of the town, asked a boy"), (6, "A clean text about boats " * 3000),
]


@pytest.mark.parametrize("corpus", [CORPUS, CORPUS + CORPUS[5:], []])
def test_pipeline(spark, scratch, corpus):
    full = [(i, t, "en", None, 5) for i, t in corpus]
    spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    item = "What is the name of the tall tower in the middle of the town"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = sorted((r["doc_id"], r["n_bytes"]) for r in corpus_pipeline.run(spark, scratch).collect())
    kept = {i: len((t or "").encode()) for i, t in corpus if i in (2, 6)}
    assert {i: n for i, n in got if i > 4 or i == 2} == kept  # of the texts without words, near copies of each other, one stays
    assert len(got) == len(kept) + bool(corpus) + (len(corpus) == 7)


def test_pipeline_leaves_only_its_result(spark, scratch, monkeypatch):
    made = []
    for module in (staging, corpus_pipeline):
        monkeypatch.setattr(module, "new_work_dir", lambda _, name: made.append(f"{scratch}/work/{len(made)}-{name}") or made[-1])
    corpus_pipeline.run(spark, tables_dir("odd"))
    assert len(made) > len(corpus_pipeline.STAGES)
    assert [os.path.basename(f) for f in made if os.path.exists(f)] == os.listdir(f"{scratch}/work")
    assert [f.rpartition("-")[2] for f in os.listdir(f"{scratch}/work")] == ["byte_bpe"]


def test_tables_of_an_outer_block_outlive_an_inner_one(spark):
    with staging.used_up(spark):
        outer = staging.stored(spark.range(3), "outer")
        with staging.used_up(spark):
            inner = staging.stored(spark.range(2), "inner")
            assert inner.count() == 2
        assert outer.count() == 3
        files = [f.removeprefix("file://") for f in (*outer.inputFiles(), *inner.inputFiles())]
        assert [os.path.exists(f) for f in files] == [True] * len(outer.inputFiles()) + [False] * len(inner.inputFiles())
    assert not any(map(os.path.exists, files))
