"""Personal data in whole texts, by patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers; these base spans always
stay. Patterns miss mentions that are run together with other numbers, or shortened where they come
up again. The random field labels every token that has a digit or an @. Neighbouring tokens share
a potential, and so do distant tokens with the same digits or letters (the skips), so what one
mention makes certain reaches the others. Loopy message passing over all of a document's tokens
gives each a probability for every label; likely ones outside the base spans become added spans.

The field's weights are fitted by pseudo-likelihood to the base spans of a bounded sample of texts.

Defined results: null and empty texts have no spans. Offsets are in code points, the end exclusive.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.text import hash_sample, map_texts, trainable

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
#: Texts with digits or an @ that the field is fitted on at most.
TRAINING_ROWS = 3_000
#: Probability from which a token outside the base spans is personal data.
CERTAIN = 0.9
ROUNDS = 12

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"\S+")
_EDGES = "!*$%&#.,;:\"'|?<>[]{}="
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("base", pa.bool_())])
SPANS_SQL = "spans array<struct<start: int, end: int, kind: string, base: boolean>>"


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right. Each @ is looked at once, so long texts take time in proportion."""
    found, begin, at = [], 0, text.find("@")
    while at >= 0:
        before = text[begin:at]
        start = begin + len(before.rstrip(_LOCAL))
        end = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((start, end))
        begin, at = end, text.find("@", end)
    return found


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind's number) of all that the patterns find, by start, then kind."""
    if not _HINT.search(text):
        return []
    found = [(a, b, 0) for a, b in emails(text)]
    for kind, pattern, right in (
        (1, _IP, lambda s: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in s.split("."))),
        (2, _CARD, lambda s: 12 <= len(d := digits_of(s)) <= 19 and luhn(d)),
        (3, _PHONE, lambda s: 9 <= len(digits_of(s)) <= 15),
    ):
        found += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if right(m[0])]
    return sorted(found, key=lambda s: (s[0], s[2]))


@dataclass
class Tokens:
    """The tokens of many texts: text number, span, features, label by the base spans; chain and skip links."""

    text: np.ndarray
    span: np.ndarray
    features: np.ndarray
    label: np.ndarray
    chain: np.ndarray
    skips: np.ndarray


def _features(token: str) -> list[bool]:
    digits, parts = digits_of(token), token.split(".")
    letters = any(c.isalpha() for c in token)
    n = len(digits)
    octets = len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)
    size = [n == 0, 1 <= n <= 3, 4 <= n <= 8, 9 <= n <= 11, 12 <= n <= 19, n > 19]
    return [True, *size, "@" in token, octets, token[0] == "+", "(" in token, "-" in token, letters, 12 <= n <= 19 and not letters and luhn(digits)]


N_FEATURES = len(_features("0"))


def read_tokens(texts: list[str], spans: list[list[tuple[int, int, int]]]) -> Tokens:
    owner, span, features, label, chain, skips = [], [], [], [], [], []
    for number, (text, known) in enumerate(zip(texts, spans, strict=True)):
        if not _HINT.search(text):
            continue
        last_of: dict[str, int] = {}
        last_end, known_from = -2, 0
        for m in _TOKEN.finditer(text):
            if not _HINT.search(m[0]) or not (core := m[0].strip(_EDGES)):
                continue
            start = m.start() + m[0].index(core)
            end = start + len(core)
            while known_from < len(known) and known[known_from][1] <= start:
                known_from += 1
            within = next((k for a, b, k in known[known_from : known_from + 4] if a < end and b > start), NONE)
            here = len(owner)
            if start - last_end <= 1:
                chain.append((here - 1, here))
            digits = digits_of(core)
            key = digits if len(digits) >= 4 else core.lower()
            if key in last_of:
                skips.append((last_of[key], here))
            last_of[key] = here
            last_end = m.end()
            owner.append(number)
            span.append((start, end))
            features.append(_features(core))
            label.append(within)
    pairs = lambda x: np.array(x, np.int64).reshape(-1, 2)
    return Tokens(np.array(owner, np.int64), pairs(span), np.array(features, np.float64).reshape(-1, N_FEATURES), np.array(label, np.int64), pairs(chain), pairs(skips))


@dataclass
class SkipChainField:
    """Log potentials: of labels by feature, of neighbours' labels (left, right), of skip-linked labels."""

    features: np.ndarray
    chain: np.ndarray
    skips: np.ndarray

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """The probability of every label for every token, with base labels as evidence."""
        alone = tokens.features @ self.features
        known = np.flatnonzero(tokens.label != NONE)
        alone[known, tokens.label[known]] += 20.0
        links = np.concatenate([tokens.chain, tokens.skips])
        shared = np.concatenate([np.broadcast_to(p, (len(x), *p.shape)) for p, x in ((self.chain, tokens.chain), (self.skips, tokens.skips))])
        source, target = np.concatenate([links, links[:, ::-1]]).T if len(links) else np.zeros((2, 0), np.int64)
        potential = np.concatenate([shared, shared.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(links))
        messages = np.zeros((len(source), NONE + 1))
        belief = alone
        for _ in range(ROUNDS if len(links) else 0):
            sent = (belief[source] - messages[back])[:, :, None] + potential
            top = sent.max(axis=1)
            new = top + np.log(np.exp(sent - top[:, None]).sum(axis=1))
            messages = (messages + new - new.max(axis=1, keepdims=True)) / 2
            belief = alone.copy()
            np.add.at(belief, target, messages)
        likely = np.exp(belief - belief.max(axis=1, keepdims=True))
        return likely / likely.sum(axis=1, keepdims=True)


def fit_field(tokens: Tokens, steps: int = 400) -> SkipChainField:
    """Potentials under which each token's label is likeliest, given its links' labels."""
    n, labels = len(tokens.label), np.eye(NONE + 1)[tokens.label]
    field = SkipChainField(np.zeros((N_FEATURES, NONE + 1)), np.zeros((NONE + 1, NONE + 1)), np.zeros((NONE + 1, NONE + 1)))
    before, after, alike = np.zeros_like(labels), np.zeros_like(labels), np.zeros_like(labels)
    np.add.at(before, tokens.chain[:, 1], labels[tokens.chain[:, 0]])
    np.add.at(after, tokens.chain[:, 0], labels[tokens.chain[:, 1]])
    np.add.at(alike, tokens.skips[:, 1], labels[tokens.skips[:, 0]])
    np.add.at(alike, tokens.skips[:, 0], labels[tokens.skips[:, 1]])
    alike /= np.maximum(alike.sum(axis=1, keepdims=True), 1)
    for _ in range(steps if n else 0):
        score = tokens.features @ field.features + before @ field.chain + after @ field.chain.T + alike @ field.skips
        likely = np.exp(score - score.max(axis=1, keepdims=True))
        wrong = (labels - likely / likely.sum(axis=1, keepdims=True)) / n
        field.features += 2.0 * (tokens.features.T @ wrong - 1e-4 * field.features)
        field.chain += 2.0 * (before.T @ wrong + (after.T @ wrong).T - 1e-4 * field.chain)
        pull = alike.T @ wrong
        field.skips += pull + pull.T - 2e-4 * field.skips
    return field


def fit(docs: DataFrame, rows: int = TRAINING_ROWS) -> SkipChainField:
    """Fit to the base spans of at most ``rows`` texts that have digits or an @."""
    docs = trainable(docs)
    chosen = hash_sample(docs.where(F.col("text").rlike("[0-9@]")).select("doc_id"), "doc_id", rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def start():
        fields = ("span", "features", "label", "chain", "skips")

        def work(part: list[str]) -> dict:
            each = [read_tokens([t], [base_spans(t)]) for t in part]
            return {f: pa.array([getattr(x, f).astype(np.float32 if f == "features" else np.int32).tobytes() for x in each], pa.binary()) for f in fields}

        return work

    sample = map_texts(texts, "span binary, features binary, label binary, chain binary, skips binary", start).collect()
    read = lambda name, kind, shape: [np.frombuffer(r[name], kind).reshape(shape) for r in sample]
    labels = read("label", np.int32, -1)
    if not sum(map(len, labels)):
        return fit_field(read_tokens([], []))
    offset = np.cumsum([0, *map(len, labels)])[:-1]
    moved = lambda name: np.concatenate([x + o for x, o in zip(read(name, np.int32, (-1, 2)), offset, strict=True)]).astype(np.int64)
    owner = np.repeat(np.arange(len(labels)), [len(x) for x in labels])
    features = np.concatenate(read("features", np.float32, (-1, N_FEATURES))).astype(np.float64)
    return fit_field(Tokens(owner, np.concatenate(read("span", np.int32, (-1, 2))), features, np.concatenate(labels).astype(np.int64), moved("chain"), moved("skips")))


def added_spans(tokens: Tokens, likely: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(text number, start, end, kind's number) of certain tokens outside the base spans; neighbours of a kind in one."""
    kind = likely.argmax(axis=1)
    sure = (tokens.label == NONE) & (kind != NONE) & (likely.max(axis=1) >= CERTAIN)
    follows = {int(b) for a, b in tokens.chain if sure[a] and sure[b] and kind[a] == kind[b] == 3}
    found: list[tuple[int, int, int, int]] = []
    for i in np.flatnonzero(sure).tolist():
        start, end = tokens.span[i].tolist()
        if i in follows:
            found[-1] = (found[-1][0], found[-1][1], end, found[-1][3])
        else:
            found.append((int(tokens.text[i]), start, end, int(kind[i])))
    return found


def find(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """doc_id and spans (by start, then kind in the order of ``KINDS``) of every document."""
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def start():
        def work(texts: list[str]) -> dict:
            known = [base_spans(t) for t in texts]
            tokens = read_tokens(texts, known)
            every = [[(a, k, b, True) for a, b, k in spans] for spans in known]
            if len(tokens.label):
                for number, a, b, k in added_spans(tokens, sent.value.marginals(tokens)):
                    every[number].append((a, k, b, False))
            rows = [[{"start": a, "end": b, "kind": KINDS[k], "base": base} for a, k, b, base in sorted(s)] for s in every]
            return {"spans": pa.array(rows, pa.list_(_SPAN))}

        return work

    return map_texts(docs, SPANS_SQL, start)
