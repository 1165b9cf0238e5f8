"""Groups of near copies against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from clicklens.llm import near_copies


def shingles(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i: i + 2]) for i in range(len(words) - 1)}


def groups_by_all_pairs(texts: list[str]) -> list[int]:
    """The smallest number reachable over pairs that share 80 % of their word pairs."""
    sets, first = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i: int) -> int:
        while first[i] != i:
            i = first[i]
        return i
    for i, x in enumerate(sets):
        for j in range(i):
            common = len(x & sets[j])
            if common and 100 * common >= 80 * (len(x) + len(sets[j]) - common):
                low, high = sorted((root(i), root(j)))
                first[high] = low
    return [root(i) for i in range(len(texts))]


def made_up_texts() -> list[str]:
    """A text with 250 edited copies that are only like the original, chains of edits, and texts that share a half."""
    rng = random.Random(3)

    def word() -> str:
        return "".join(rng.choices("abcdefghij", k=5))

    original = [word() for _ in range(200)]
    half = [word() for _ in range(60)]
    texts = []
    for k in range(250):
        copy = list(original)
        for at in rng.sample(range(200), 9):
            copy[at] = word()
        texts.append(copy)
    texts.append(original)
    chain = [word() for _ in range(120)]
    for k in range(30):
        chain = list(chain)
        for at in rng.sample(range(120), 5):
            chain[at] = word()
        texts.append(chain)
    texts += [half + [word() for _ in range(30)] for _ in range(100)]
    texts += [[word() for _ in range(rng.randrange(1, 50))] for _ in range(100)]
    rng.shuffle(texts)
    return [" ".join(t) for t in texts]


def test_no_link_is_lost(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_copies.near_copies(docs, words=2).collect()}
    wanted = groups_by_all_pairs(texts)
    assert len(set(wanted)) < 350
    # minhash tables can miss a link that is just similar enough, of which there are 280 here
    assert sum(found[i] != w for i, w in enumerate(wanted)) <= 2


def test_documents_are_compared_even_if_no_hub_is_like_them(spark):
    # Made-up texts: 40 pairs of near copies, which all share every table.
    rng = random.Random(5)
    texts = []
    for _ in range(40):
        words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(60)]
        texts += [" ".join(words), " ".join([*words, "more"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    one = F.array(*(F.lit(k).cast("long") for k in range(near_copies.HALVES)))
    sets = near_copies.sketches(docs, 2).select(F.col("row").alias("id"), "doc_id", "n_shingles", one.alias("a"), one.alias("b"))
    labels = sets.select("id", F.col("id").alias("component"))
    links = near_copies._link_tables(docs, sets, labels, near_copies.HALVES, 2, 80)
    numbers = {r.id: r.doc_id for r in sets.collect()}
    assert {frozenset((numbers[r.id] // 2, numbers[r.hub] // 2)) for r in links.collect()} == {frozenset([k]) for k in range(40)}


def test_no_further_round_follows_one_that_links_few_documents(spark, monkeypatch):
    # Made-up texts: 30 unlike ones and a single pair of near copies, which all share every table.
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60)) for _ in range(31)]
    texts.append(texts[0] + " more")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    one = F.array(*(F.lit(k).cast("long") for k in range(near_copies.HALVES)))
    sets = near_copies.sketches(docs, 2).select(F.col("row").alias("id"), "doc_id", "n_shingles", one.alias("a"), one.alias("b"))
    labels = sets.select("id", F.col("id").alias("component"))
    rounds, pairs = [], near_copies._pairs
    monkeypatch.setattr(near_copies, "_pairs", lambda *given: rounds.append(1) or pairs(*given))
    links = near_copies._link_tables(docs, sets, labels, near_copies.HALVES, 2, 80)
    numbers = {r.id: r.doc_id for r in sets.collect()}
    assert {frozenset((numbers[r.id], numbers[r.hub])) for r in links.collect()} == {frozenset([0, 31])}
    assert len(rounds) == 1


def test_parities_rule_out_pairs_that_differ_too_much_and_no_link(spark):
    # Made-up sets: each shares all but ``k`` of its 300 members with the first, so that links end at k = 33.
    rng = np.random.default_rng(7)
    first = rng.integers(0, 1 << 63, 300, np.uint64)
    sets = [np.unique(np.concatenate([first[k:], rng.integers(0, 1 << 63, k, np.uint64)])) for k in range(0, 100)]
    first = near_copies.parities(first).tolist()
    rows = [(k, 300, first, 300, near_copies.parities(x).tolist()) for k, x in enumerate(sets)]
    pairs = spark.createDataFrame(rows, "k int, n long, parity array<long>, hub_n long, hub_parity array<long>")
    possible = {r.k for r in pairs.where(near_copies.may_be_near(80)).collect()}
    assert possible >= set(range(34))
    assert possible <= set(range(45))
