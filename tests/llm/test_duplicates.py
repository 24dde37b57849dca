import random
from collections import defaultdict

import numpy as np
import pytest

from tarmac.llm import exact_dedup, repeated_passages, simhash
from tarmac.llm.components import connected_components


def test_exact_copies_match_grouping_by_text(spark):
    texts = ["Same", "same", "SAME", "Ä", "ä", "", None, "other"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.deduplicate(docs).collect()}
    assert got == {
        0: (2, 3, False), 1: (2, 3, False), 2: (2, 3, True), 3: (3, 1, True), 4: (4, 1, True), 5: (6, 2, False), 6: (6, 2, True), 7: (7, 1, True)
    }


def test_history_decides_for_texts_it_has_and_others_group_among_themselves(spark):
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    old = frame([(i, f"old {i % 50}") for i in range(200)])
    new = frame([(1000, "old 7"), (1001, "new"), (1002, "NEW"), (1003, "alone")])
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.deduplicate(new, old).collect()}
    assert got == {1000: (157, 4, False), 1001: (1002, 2, False), 1002: (1002, 2, True), 1003: (1003, 1, True)}


@pytest.mark.parametrize("n", [0, 1, 5000])
def test_hash_is_minimal_and_perfect(n):
    keys = np.random.default_rng(n).integers(0, 2**63, (n, 4), np.uint64)
    assert sorted(exact_dedup.slots(exact_dedup.build_levels(keys), keys)) == list(range(n))


def _components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if linked(a, b):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


@pytest.mark.parametrize(("crowd", "most_bits"), [(100, 2), (3, 2), (3, 3)])
def test_links_match_comparing_all_fingerprints(spark, monkeypatch, crowd, most_bits):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rnd = random.Random(crowd)
    centre, marks = rnd.getrandbits(64), set()
    while len(marks) < 300:
        x = centre if rnd.random() < 0.5 else rnd.getrandbits(64)
        for _ in range(rnd.randint(0, 5)):
            x ^= 1 << rnd.randrange(64)
        marks.add(x - (1 << 64) if x >> 63 else x)
    marks = sorted(marks)
    links = simhash.links(spark.createDataFrame([(m,) for m in marks], "fingerprint long"), most_bits)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    want = _components(marks, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= most_bits)
    assert {m: found.get(m, m) for m in marks} == want


def test_passages_match_a_set_of_all_strings(spark, monkeypatch):
    rnd = random.Random(4)
    text = lambda n: "".join(rnd.choice("abcdefgh é") for _ in range(n))
    shared = [text(rnd.randint(60, 400)) for _ in range(8)]
    rows = [(i * 7 % 100, "".join(rnd.choice([text(rnd.randint(0, 80)), *rnd.sample(shared, 2)]) for _ in range(4))) for i in range(100)]
    rows += [(200, "ab" * 300), (201, "x" * 500), (202, "x" * 99), (203, "🙂" * 25), (204, "🙂" * 25)]
    seen, want = set(), {}
    for i, t in sorted(rows):
        data, gone = t.encode(), set()
        for a in range(len(data) - 99):
            gone |= set(range(a, a + 100)) if data[a : a + 100] in seen else set()
            seen.add(data[a : a + 100])
        want[i] = bytes(c for j, c in enumerate(data) if j not in gone)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for crowd in (2000, 3):
        monkeypatch.setattr(repeated_passages, "CROWD", crowd)
        got = {r["doc_id"]: bytes(r["kept"]) for r in repeated_passages.remove_repeats(docs).collect()}
        assert got == want


@pytest.mark.parametrize("letters", ["a", "ab", "abcdefgh"])
def test_previous_factors_match_a_search_of_all_earlier_places(letters):
    rnd = random.Random(5)
    data = "".join(rnd.choice(letters) for _ in range(400)).encode() + bytes(100)
    data = data[:250] + data[20:170] + data[250:]
    words = repeated_passages.first_eight(np.frombuffer(data, np.uint8))
    places = range(len(data) - 100)
    order = sorted(places, key=lambda i: data[i : i + 100])
    got = repeated_passages.previous_factors(words, np.array(order), np.array(order, np.int32))
    for i, length in zip(order, got.tolist(), strict=True):
        longest = 0
        while longest < 100 and data.find(data[i : i + longest + 1], 0, i + longest) >= 0:
            longest += 1
        assert length == longest


@pytest.mark.parametrize("n", [0, 1, 2, 3, 64, 257])
def test_previous_smaller_matches_a_plain_search(n):
    values = np.random.default_rng(n).integers(0, 20, n)
    want = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(n)]
    assert repeated_passages.previous_smaller(values).tolist() == want


def test_fingerprint_is_the_majority_of_shingle_hashes():
    counts = defaultdict(int)
    hashes = simhash.shingle_hashes("One two  three\tfour", 3)
    assert len(hashes) == 2 and len(simhash.shingle_hashes("one two", 3)) == 1
    for h in hashes.tolist():
        for b in range(64):
            counts[b] += h >> b & 1
    assert simhash.fingerprint("One two  three\tfour") % 2**64 == sum(1 << b for b in range(64) if 2 * counts[b] > 2)
    assert simhash.fingerprint("") == 0
