"""Fingerprints and their links against plain Python; all texts are invented."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from orderpulse.llm import fingerprints

SCHEMA = "doc_id bigint, text string, print string, n int"


def plain_fingerprint(text: str, size: int) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], most_bits: int) -> dict[int, int]:
    found, rest = {}, dict(prints)
    while rest:
        front = [rest.popitem()]
        group = []
        while front:
            i, p = front.pop()
            group.append(i)
            near = [(j, q) for j, q in rest.items() if (p ^ q).bit_count() <= most_bits]
            front += near
            for j, _ in near:
                del rest[j]
        found.update(dict.fromkeys(group, min(group)))
    return found


def test_fingerprints_of_odd_and_long_texts(monkeypatch):
    monkeypatch.setattr(fingerprints, "SLICE_BYTES", 50)
    rng = random.Random(1)
    texts = ["", " \t\n", "One", "a B c", "a b c d", "É é x\x0by", "x" * 500, " ".join(rng.choices("abcdefgh", k=900)), "  ".join(rng.choices(["aa", "Bbb", "c" * 80], k=300))]
    for text in texts:
        for size in (1, 4):
            assert fingerprints.fingerprint(text.encode(), size) == plain_fingerprint(text, size), text[:20]


@pytest.mark.parametrize("most_bits", [3, 4])
def test_documents_linked_by_fingerprints(spark, monkeypatch, most_bits):
    monkeypatch.setattr(fingerprints, "MOST_TOGETHER", 40)
    rng = random.Random(8)
    texts: list[str | None] = [None, "", "word", "word", "two words"]
    for _ in range(60):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 30, 300]))]
        texts += [" ".join(words), " ".join(words).upper()]
        for _ in range(3):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = fingerprints.mark_similar_fingerprints(frame, shingle=4, most_bits=most_bits).collect()
    prints = {i: plain_fingerprint(t or "", 4) for i, t in enumerate(texts)}
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == plain_components(prints, most_bits)
    assert len(found) == len(texts)


@pytest.mark.parametrize("parts", [2, 3, 4, 5])
def test_all_near_fingerprints_are_connected_for_any_number_of_parts(spark, monkeypatch, parts):
    """A dense family, of which all share most parts, beside random ones."""
    monkeypatch.setattr(fingerprints, "best_parts", lambda n, most_bits: parts)
    monkeypatch.setattr(fingerprints, "SMALL", 10)
    rng = np.random.default_rng(parts)
    prints = rng.integers(0, 1 << 63, 700, dtype=np.uint64)
    for i in range(250):
        prints[i] = prints[699] if i < 100 else prints[i + 250]
        for bit in rng.choice(64, rng.integers(1, 7), replace=False):
            prints[i] ^= np.uint64(1 << int(bit))
    unique = {int(p): int(p) for p in prints}
    frame = spark.createDataFrame([(int(p),) for p in np.array(list(unique), np.uint64).view(np.int64)], "print bigint")
    links = fingerprints._links(frame, 4).collect()
    assert all((r.a ^ r.b).bit_count() <= 4 or ((r.a ^ r.b) % 2**64).bit_count() <= 4 for r in links)
    leader = dict(unique)

    def find(p: int) -> int:
        while leader[p] != p:
            p = leader[p]
        return p

    for r in links:
        a, b = sorted((find(r.a % 2**64), find(r.b % 2**64)))
        leader[b] = a
    assert {p: find(p) for p in unique} == plain_components(unique, 4)


def test_limits_are_the_cheapest_that_miss_nothing():
    rng = np.random.default_rng(5)
    near = rng.integers(0, 1000, (50, 4, 5)).cumsum(2).astype(float)
    placings = np.tile([1, 17, 137, 697, 2517], (4, 1))
    limits, cost = fingerprints.allocate(near, placings, 4)
    assert (limits.sum(1) == 1).all() and limits.min() >= -1
    costs = np.concatenate([np.zeros((50, 4, 1)), near + fingerprints.PLACING * placings], axis=2)
    best = [min(costs[i, 0, a] + costs[i, 1, b] + costs[i, 2, c] + costs[i, 3, 5 - a - b - c] for a in range(6) for b in range(6 - a) for c in range(6 - a - b)) for i in range(50)]
    assert np.allclose(cost, best)


def test_odd_rows_and_empty_tables(spark):
    rows = [(None, "same text here", None, None), (None, None, None, None), (4, "Same text here", None, None), (4, "same  text here", None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = fingerprints.mark_similar_fingerprints(frame).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [("4", "4"), ("4", "4"), ("None", "4"), ("None", "None")]
    assert fingerprints.mark_similar_fingerprints(frame.limit(0)).collect() == []
