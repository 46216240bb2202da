"""Spelling variants, ranked search and fingerprints against plain versions, on odd rows and empty tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from corpus_samples import documents, odd_texts

from tocoflow.llm import fingerprints, search, spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants(documents, odd_texts):
    draw = random.Random(3)
    common = ["".join(draw.choices("abcé", k=draw.randrange(7, 10))) for _ in range(60)]
    changed = [w[:k] + draw.choice(["", "x", "ab", w[k] + "c"]) + w[k + 1:] for w in common for k in draw.sample(range(len(w)), 4)]
    texts = [*odd_texts, " ".join(common * 25), " ".join(w.upper() for w in changed), ", ".join(changed * 2), "Ünterwegs ünterwegs"]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{7,}", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= 10 * counts[w]}
    found = spelling.spelling_variants(spelling.count_words(documents(texts, word="'own'"))).collect()
    assert len(found) == len(counts) and len(form) > 100
    for r in found:
        root = r["word"]
        while root in form:
            root = form[root]
        top = form.get(r["word"])
        assert tuple(r) == (r["word"], top, root, counts[r["word"]], len(near[r["word"]]), counts.get(top))


def test_roots_follow_long_chains(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(6)], "word string, form string")
    assert {r["root"] for r in spelling.follow_forms(chain, 7).collect()} == {"w6"}


def test_ranked_search(documents, odd_texts, spark):
    draw = random.Random(8)
    words = [f"t{i}" for i in range(120)]
    texts = [*odd_texts, *(" ".join(draw.choices(words, range(1, 121), k=draw.randrange(1, 90))) for _ in range(300)), "T7, é-t7"]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(20)] + [(20, None), (None, "t7 É é"), (3, "t7"), (21, "nowhere")]
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return term.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    docs = [Counter(terms(t)) for t in texts]
    n_docs, n_terms, holding = sum(map(bool, docs)), sum(d.total() for d in docs), Counter(t for d in docs for t in d)
    expected = set()
    for item in {i for i, _ in items}:
        scores = []
        for doc_id, own in enumerate(docs):
            length = 10 + 90 * own.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (
                1_000_000_000 * own[t] // (1000 * own[t] + 8 * length)) for t in {t for i, x in items if i == item for t in terms(x)} & set(own))
            scores += [(-score, doc_id)] if score else []
        expected |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1)}
    table = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in search.search_documents(documents(texts, rank="'own'"), table).collect()} == expected
    assert search.search_documents(documents(texts), table.where("item_id > 99")).collect() == []


def test_pair_bounds_close_a_search_early():
    import numpy as np
    # terms 1 and 2 never meet, so together they add no more than one of them
    found, docs = np.array([0] * 20 + [1] * 30 + [2] * 30), np.concatenate([np.arange(20), np.arange(20, 80)])
    block = search.IndexBlock(np.full(80, 10), docs, found, np.ones(80, np.int64), np.array([150, 100, 100]), 80, 800)
    block.add_pairs({(0, 1), (1, 2)})
    assert block.pairs[1, 2] == block.peak(1) < block.peak(0)
    assert block.search([0, 1, 2], 10)[0].tolist() == list(range(20))


def test_fingerprints(documents, odd_texts, spark):
    lines = [[f"line {i} of text {t} " + "and more words " * (i % 40) for i in range(n)] for t, n in enumerate((3, 12, 60, 400))]
    texts = [*odd_texts, *map("\n".join, lines), *("\n".join([*own[:-1], "new end"]) for own in lines)]
    pairs = [(a, b) for i, a in enumerate(texts) for b in (a, texts[i - 1], texts[i - 4])]
    table = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i long, a string, b string")
    for side in "ab":
        table = fingerprints.with_fingerprint(table, side, side)
    found = fingerprints.compare_versions(table, "a", "b", "near").collect()
    prints = {}
    assert len(found) == len(pairs)
    for r in found:
        a, b = (set(re.findall(fingerprints.PASSAGE, r[side] or "")) for side in "ab")
        assert (len(r["near_changes"]["removed"]), len(r["near_changes"]["added"])) == (len(a - b), len(b - a))
        assert set(r["near_changes"]["removed"]) == set(r["a_digests"]) - set(r["b_digests"])
        assert math.isclose(r["near"], 2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0, abs_tol=1e-12)
        assert prints.setdefault(r["a"] or "", r["a_cells"]) == r["a_cells"]
    assert fingerprints.with_fingerprint(documents(["x"]).where("doc_id < 0"), "text", "own").collect() == []


def test_empty_vocabulary(documents):
    assert spelling.spelling_variants(spelling.count_words(documents([None, "short words"]))).collect() == []
