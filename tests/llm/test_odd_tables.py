"""Every job on empty tables, nulls, repeated rows, very long texts and clashing column names."""

import os

import pytest

from tarmac.llm import byte_bpe, decontaminate, exact_dedup, language_id, pii, quality, repeated_passages, simhash, token_counts, toxicity
from tests.llm.data import ODD, documents

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def _labels(spark):
    return spark.createDataFrame([(4, 1, 0), (5, 0, 1), (99, None, None)], "doc_id long, quality int, toxic int")


def _items(spark):
    return spark.createDataFrame([(1, None), (2, "")], "item_id long, text string")


JOBS = {
    "quality": lambda s, d: quality.score(d, quality.fit(d, _labels(s), metadata=("n_chars",))),
    "pii": lambda s, d: pii.find(d, pii.fit(d)),
    "toxicity": lambda s, d: toxicity.grade(d, toxicity.fit(d, _labels(s))),
    "exact": lambda s, d: exact_dedup.deduplicate(d),
    "simhash": lambda s, d: simhash.near_duplicates(d),
    "tokens": lambda s, d: token_counts.count_tokens(d, f"{TOKENIZERS}/byte_bpe_50k.json"),
    "passages": lambda s, d: repeated_passages.remove_repeats(d),
    "bpe": lambda s, d: byte_bpe.encode(d, byte_bpe.read_ranks(f"{TOKENIZERS}/byte_bpe_50k.tiktoken")),
    "language": lambda s, d: language_id.identify(d, language_id.fit(d)),
}


@pytest.mark.parametrize("job", JOBS)
def test_one_row_for_every_document(spark, job):
    got = sorted(str(r["doc_id"]) for r in JOBS[job](spark, documents(spark)).collect())
    assert got == sorted(str(i) for i, _ in ODD)
    assert JOBS[job](spark, documents(spark, [])).count() == 0


def test_no_items_no_matches(spark):
    assert decontaminate.contaminated(documents(spark), _items(spark)).count() == 0
    assert decontaminate.contaminated(documents(spark, []), _items(spark).limit(0)).count() == 0


def test_filter_keeps_columns_and_clean_documents(spark):
    docs = documents(spark)
    model = toxicity.fit(docs, _labels(spark))
    kept = toxicity.without_toxic(docs, model)
    assert kept.schema == docs.schema and kept.count() == len(ODD)
