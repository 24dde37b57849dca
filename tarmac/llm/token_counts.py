"""Token counts of whole texts by a compiled transducer.

Tokenizing for a count needs no ids. Texts are cut before their spaces, and a word that they repeat is
counted once. A transducer compiled from the tokenizer's split pattern (:mod:`tarmac.llm.pretokens`) finds
the pre-tokens of many words at once. A second one, compiled from its merges
(:mod:`tarmac.llm.merge_transducer`), reads each pre-token's bytes and emits tokens on the way; a task
remembers the sums of pre-tokens that it has met.

Special tokens that stand in a text count as one token each, as the tokenizer handles them by
default. Defined results: null and empty texts have no bytes and no tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tarmac.llm import pretokens
from tarmac.llm.merge_transducer import TokenTransducer
from tarmac.llm.text import Memo, map_texts

SPLITS = "ByteLevel"
WHITE = r"[\t-\r \x{85}\pZ]"
#: Texts that stay whole: those with a space inside a run of white space, where no pre-token need start, and
#: those with the character that marks the cuts.
WHOLE = rf"{WHITE} {WHITE}|{WHITE} $|\x00"


def special_tokens(definition: dict) -> list[str]:
    """Added tokens of a tokenizer file, the longest first."""
    return sorted((t["content"] for t in definition.get("added_tokens", ())), key=len, reverse=True)


def spaced_words(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The texts cut before each space, where a pre-token starts, and for every word the number of its text."""
    column = pa.array(texts, pa.string())
    whole = pc.match_substring_regex(column, WHOLE)
    cut = pc.split_pattern(pc.replace_substring(column.filter(pc.invert(whole)), " ", "\0 "), "\0")
    uncut = whole.to_numpy(zero_copy_only=False)
    text = np.concatenate([np.flatnonzero(~uncut)[pc.list_parent_indices(cut)], np.flatnonzero(uncut)])
    return pa.concat_arrays([cut.flatten(), column.filter(whole)]).dictionary_encode(), text


def python_ints(numbers: np.ndarray) -> Iterator[int]:
    """The numbers one by one, without a list of them all, which takes several times the array's memory."""
    return chain.from_iterable(part.tolist() for part in np.array_split(numbers, len(numbers) // 100_000 + 1))


@lru_cache(maxsize=1)
def counter(tokenizer_json: str) -> Callable[[list[str]], np.ndarray]:
    """A function from texts to their token counts, for a byte-level BPE tokenizer given as JSON.

    A Python worker keeps it, and with it the compiled transitions, for its next task.
    """
    definition = json.loads(tokenizer_json)
    splits = definition.get("pre_tokenizer") or {}
    if splits.get("type") != SPLITS or not splits.get("use_regex", True) or splits.get("add_prefix_space") or definition.get("normalizer"):
        raise ValueError("only byte-level tokenizers without a normalizer or prefix space are supported")
    model = definition["model"]
    if model["type"] != "BPE" or any(model.get(k) for k in ("ignore_merges", "dropout", "continuing_subword_prefix", "end_of_word_suffix")):
        raise ValueError("only plain byte-pair merges are supported")
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    special = special_tokens(definition)
    pattern = regex.compile("|".join(map(regex.escape, special))) if special else None
    emitted = Memo(TokenTransducer(model["vocab"], merges).count)

    def count_each(words: pa.Array) -> np.ndarray:
        joined, starts, ends = pretokens.starts(words.to_numpy(zero_copy_only=False).tolist())
        word = np.searchsorted(ends, starts, side="right")
        stops = np.minimum(np.append(starts[1:], len(joined)), ends[word])
        tokens = np.fromiter(map(emitted.__getitem__, map(joined.__getitem__, map(slice, python_ints(starts), python_ints(stops)))), np.int64, len(starts))
        emitted.trim()
        return np.bincount(word, tokens, len(words)).astype(np.int64)

    def count(texts: list[str]) -> np.ndarray:
        pieces, owner, total = texts, np.arange(len(texts)), np.zeros(len(texts), np.int64)
        if pattern and any(s in t for t in texts for s in special):
            cut = [pattern.split(t) for t in texts]
            pieces = [p for c in cut for p in c]
            owner = np.repeat(owner, [len(c) for c in cut])
            total += [len(c) - 1 for c in cut]
        words, piece = spaced_words(pieces)
        tokens = count_each(words.dictionary)[words.indices]
        return total + np.bincount(owner[piece], tokens, len(texts)).astype(np.int64)

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every document.

    ``tokenizer_file`` is read here and sent to the tasks, which needn't see its folder.
    """
    with open(os.path.expanduser(tokenizer_file), encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        count = counter(sent.value)
        return lambda texts: {"n_bytes": np.array([len(t.encode()) for t in texts], np.int64), "n_tokens": count(texts)}

    return map_texts(docs, "n_bytes bigint, n_tokens bigint", start)
