"""Periodic runs against a plain search over all periods and starts."""

import random

from tarmac.llm.periodic_runs import collapse_runs
from tests.llm.data import ODD, documents


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                stretch = words[start : start + length]
                if not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_texts(n):
    rnd = random.Random(7)
    for i in range(n):
        words = []
        for _ in range(rnd.randint(1, 5)):
            unit = [rnd.choice("ab" if i % 2 else "abcdefgh") for _ in range(rnd.randint(1, 9))]
            words += unit * rnd.randint(1, 7) + unit[: rnd.randint(0, len(unit))]
        yield " ".join(words)


def test_equals_plain_search(spark):
    texts = list(made_texts(400))
    rows = [(i, t) for i, t in enumerate(texts)]
    for r in collapse_runs(documents(spark, rows)).collect():
        words = texts[r["doc_id"]].split()
        runs = plain_runs(words)
        assert [tuple(x) for x in r["runs"]] == runs
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_odd_texts(spark):
    got = {r["doc_id"]: r for r in collapse_runs(documents(spark)).collect()}
    assert len(got) == len({i for i, _ in ODD})
    assert [got[i]["collapsed"] for i in (1, 2, 3)] == ["", "", ""]
    assert [tuple(x) for x in got[6]["runs"]] == [(0, 40_000, 1)] and got[6]["collapsed"] == "word"
    assert got[8]["collapsed"] == "Émile a mangé 3 pommes à 12:30 🙂" and got[8]["runs"] == []
    assert collapse_runs(documents(spark, [])).count() == 0


def test_white_space_is_ascii_only(spark):
    text = "a\u00a0b\tc\n" * 6
    (row,) = collapse_runs(documents(spark, [(1, text)])).collect()
    assert [tuple(x) for x in row["runs"]] == [(0, 12, 2)] and row["collapsed"] == "a\u00a0b c"
