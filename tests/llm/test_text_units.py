"""Hashes, suffix arrays and components against plain versions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from corpus_samples import odd_texts

from tocoflow.llm.components import connected_components
from tocoflow.llm.repeated_bytes import repeated_starts
from tocoflow.llm.similar_sets import SMALL_BLOCK, spanning_links
from tocoflow.llm.suffix_array import common_prefixes, suffix_array
from tocoflow.llm.wordhash import shingles, text_bytes, word_hashes


def test_words_and_shingles_match_plain_splitting(odd_texts):
    data, offsets = text_bytes(pa.array(odd_texts))
    hashes, _, rows = word_hashes(data, offsets)
    words = [t.encode().split() if t else [] for t in odd_texts]
    assert np.diff(rows).tolist() == list(map(len, words))
    flat = [w for own in words for w in own]
    assert len(set(hashes.tolist())) == len(set(flat)) == len(set(zip(hashes.tolist(), flat)))
    values, at = shingles(hashes, rows)
    plain = [tuple(own[i:i + 5]) for own in words for i in range(max(len(own) - 4, min(len(own), 1)))]
    assert len(set(values.tolist())) == len(set(plain)) == len(set(zip(values.tolist(), plain)))
    assert np.diff(at).tolist() == [max(len(own) - 4, min(len(own), 1)) for own in words]


def test_suffix_array_and_common_prefixes():
    random = np.random.default_rng(1)
    for _ in range(500):
        text = random.integers(0, random.integers(1, 5) + 1, random.integers(1, 50))
        order = suffix_array(text)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: tuple(text[i:]))
        common = common_prefixes(text, order, 11)
        for a, b in zip(order[1:], order):
            own, other = text[a:].tolist(), text[b:].tolist()
            same = next((k for k, (x, y) in enumerate(zip(own, other)) if x != y), min(len(own), len(other)))
            assert common[a] == (11 if same >= 11 else common[a]) and common[a] <= same and same - common[a] < 8


def test_repeated_starts():
    random = np.random.default_rng(2)
    for _ in range(100):
        pieces = [bytes(random.integers(97, 99, random.integers(5, 60)).astype(np.uint8)) for _ in range(random.integers(1, 12))]
        seen = set()
        for piece, found in zip(pieces, repeated_starts(pieces, 9)):
            expected = []
            for k in range(len(piece) - 8):
                if piece[k:k + 9] in seen:
                    expected.append(k)
                seen.add(piece[k:k + 9])
            assert found.tolist() == expected


def _groups(n, links):
    group = list(range(n))
    for a, b in links:
        group = [group[a] if g == group[b] else g for g in group]
    return {frozenset(i for i in range(n) if group[i] == g) for g in group}


def test_spanning_links_connect_what_all_links_connect():
    random = np.random.default_rng(3)
    for size in (20, 400):
        base = np.arange(size)
        sets = [np.unique(np.concatenate((random.choice(base, size - random.integers(0, size // 4), replace=False),
                                          random.integers(10_000, 20_000, random.integers(0, size // 8))))) for _ in range(24)]
        assert (sum(map(len, sets)) >= SMALL_BLOCK) == (size == 400)
        every = [(i, j) for i in range(24) for j in range(i)
                 if 100 * (c := len(np.intersect1d(sets[i], sets[j]))) >= 80 * (len(sets[i]) + len(sets[j]) - c)]
        links = spanning_links(sets, 80)
        assert _groups(24, links) == _groups(24, every) and len(links) < 24


def test_connected_components(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 160)]
    edges = spark.createDataFrame([*chain, *star, (200, 201), (201, 200), (7, 7)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}
    assert connected_components(edges.where("a < 0")).count() == 0
