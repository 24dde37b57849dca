import json
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tarmac.llm import byte_bpe, token_counts
from tarmac.llm.merge_transducer import TokenTransducer

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = ["'", "s", "t", "re", "v", "l", "'ll", "d", " ", "  ", "\n", "\t", "é", "1", "²", "!", " ", "\x1c", "\x85", "中", "<|endoftext|>", "\0", "🙂"]


def _texts(n, longest):
    rnd = random.Random(n)
    return ["".join(rnd.choice(PARTS) for _ in range(rnd.randint(0, longest))) for _ in range(n)]


def test_counts_equal_the_library(spark):
    texts = [*_texts(3000, 30), "a" * 3000, " " * 3000 + "x"]
    library = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, f"{FOLDER}/byte_bpe_50k.json").collect()}
    assert got == {i: (len(t.encode()), len(library.encode(t, add_special_tokens=False))) for i, t in enumerate(texts)}


def test_white_space_around_words_counts_as_in_the_library():
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as f:
        count = token_counts.counter(f.read())
    library, rnd = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), random.Random(5)
    gaps = [" "] * 12 + ["  ", "   ", "\n", " \n", "\n ", "\n  ", "\t ", "\u3000 ", "\xa0 ", "\x1c ", "\v ", "\0 "]
    texts = ["".join(rnd.choice(["it's", "the", "x,", "é!", "42", ""]) + rnd.choice(gaps) for _ in range(n % 12)) for n in range(5000)]
    assert count(texts).tolist() == [len(library.encode(t, add_special_tokens=False)) for t in texts]
    assert count(["", " "]).tolist() == [0, 1]


def test_repeated_words_are_cut_into_pre_tokens_once(monkeypatch):
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as f:
        count = token_counts.counter(f.read())
    read, starts = [], token_counts.pretokens.starts
    monkeypatch.setattr(token_counts.pretokens, "starts", lambda words: read.extend(words) or starts(words))
    assert count(["the cat, the dog"] * 100 + ["a   b"]).tolist() == [5] * 100 + [4]
    assert sorted(read) == [" cat,", " dog", " the", "a   b", "the"]


def test_transitions_emit_what_the_merges_give():
    """Two merges: a word grows by a token, by none, or loses one when later letters let earlier ones merge."""
    letters = {c: i for i, c in enumerate("abcd")}
    counts = TokenTransducer({**letters, "bc": 4, "abc": 5, "cd": 6}, [("b", "c"), ("a", "bc"), ("c", "d")])
    state, emitted = 0, []
    for byte in b"abcd":
        state, more = counts[state << 8 | byte]
        emitted.append(more)
    assert emitted == [1, 1, -1, 1]
    assert [counts.count(w) for w in ("", "ab", "abc", "bcd", "cdcd", "abcabc")] == [0, 2, 1, 2, 2, 2]


def test_states_share_the_letters_of_open_places():
    letters = {c: i for i, c in enumerate("abcd")}
    counts = TokenTransducer({**letters, "bc": 4, "abc": 5, "cd": 6}, [("b", "c"), ("a", "bc"), ("c", "d")])
    assert [counts.count(w) for w in ("abcd", "dabab", "cabcab")] == [2, 5, 4]
    held = [read for state in counts.states for read, _, _ in state]
    assert len({id(read) for read in held}) == len({*held}) < len(held)


@pytest.mark.parametrize("most", [50, 1_000_000])
def test_emitted_counts_add_up_to_the_merges(most):
    """Also when so few transitions are kept that compiling starts afresh inside words."""
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as f:
        model = json.load(f)["model"]
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    counts, library = TokenTransducer(model["vocab"], merges, most), BPE(model["vocab"], merges)
    rnd = random.Random(most)
    words = ["".join(rnd.choices("aehinrst éщ中🙂-=", k=rnd.randint(1, 40))) for _ in range(1000)] + [c * n for c in " -a" for n in (1, 127, 128, 129, 700)]
    assert [counts.count(w) for w in words] == [len(library.tokenize("".join(counts.letters[b] for b in w.encode()))) for w in words]


def test_chunked_encoding_equals_the_library_and_decodes(spark):
    """Chunks much shorter than the texts, one pre-token longer than the overlap."""
    ranks = byte_bpe.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*_texts(200, 200), "a" * 300, "it's " * 100]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks, chunk=50, overlap=12), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(texts[r["doc_id"]])
        assert bytes(r["decoded"]).decode() == texts[r["doc_id"]]


def test_long_white_space_is_encoded():
    encode = byte_bpe.Encoder(byte_bpe.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken"))
    assert len(encode(" " * 200_000 + "x")) == 4 * len(encode(" ")) // 4 * 200_000
