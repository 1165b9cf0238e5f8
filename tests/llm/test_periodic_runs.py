"""Periodic runs against a search that tries every start and period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from clicklens.llm import periodic_runs as runs


def by_trying_all(words: list) -> list[tuple[int, int, int]]:
    """Runs of at least six words and four shortest periods."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end + p - start >= max(6, 4 * p):
                found.setdefault((start, end + p - start), p)  # the shortest period comes first
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_all_runs_of_short_sequences(letters):
    rng = random.Random(letters)
    for _ in range(300):
        words = [rng.randrange(letters) for _ in range(rng.randrange(60))]
        if rng.random() < 0.7 and words:
            a, p = rng.randrange(len(words)), rng.randrange(1, 12)
            for i in range(a + p, len(words)):
                words[i] = words[i - p]
            words += [rng.randrange(letters) for _ in range(rng.randrange(9))]
        assert list(map(tuple, runs.periodic_runs(np.array(words, np.int64)).tolist())) == by_trying_all(words)


def made_up_texts() -> list[str | None]:
    rng = random.Random(1)
    texts: list[str | None] = [None, "", " \n", "a", "a a a a a", "a a a a a a", "x y " * 4, "x y " * 4 + "x", "A a " * 3]
    for k in range(60):
        words = [rng.choice("the of lo ka mi nu te".split()) + rng.choice(["", ".", "é", "\x1c"]) for _ in range(k * 7)]
        a, p = rng.randrange(k * 7 + 1), rng.randrange(1, 40)
        texts.append("\t".join(words[:a] + words[a: a + p] * rng.randrange(2, 9) + words[a + p:]))
    return texts


def test_documents_are_searched_by_themselves(spark):
    texts = made_up_texts() + ["same words " * 20_000, "same words " * 2]
    docs = spark.createDataFrame([(i, "x", t) for i, t in enumerate(texts)] + [(None, "y", "b " * 7), (3, "z", "a")],
                                 "doc_id long, runs string, text string")
    found = runs.periodic_run_digest(docs.repartition(3)).collect()
    assert len(found) == len(texts) + 2
    found = {r.doc_id: r for r in found}
    for i, text in enumerate(texts):
        words = (text or "").replace("\t", " ").replace("\n", " ").strip(" ").split(" ") if (text or "").strip(" \n") else []
        wanted = by_trying_all(words) if len(words) < 5000 else [(0, 40_000, 2)]
        dropped = {k for s, n, p in wanted for k in range(s + p, s + n)}
        best = min(wanted, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert tuple(found[i])[1:6] == (len(wanted), *best, best[1] and best[1] * 1000 // best[2])
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in wanted)
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert tuple(found[i])[6:] == tuple(hashlib.sha256(t.encode()).hexdigest() for t in (lines, kept))
    assert found[None].n_runs == 1


def test_empty_table_has_no_runs(spark):
    assert runs.periodic_run_digest(spark.createDataFrame([], "doc_id long, text string")).count() == 0
