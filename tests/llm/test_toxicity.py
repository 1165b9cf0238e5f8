"""Training examples are counted a few at a time, so that memory follows the vocabulary and not their length."""

from __future__ import annotations

import tracemalloc

import numpy as np

from clicklens.llm import toxicity


def test_document_counts_hold_few_examples_at_once(monkeypatch):
    monkeypatch.setattr(toxicity, "AT_ONCE", 5_000)
    rng = np.random.default_rng(1)
    examples = [rng.integers(0, 3_000, 2_000).astype("<u4").tobytes() for _ in range(400)]
    toxicity.document_counts(examples[:1])  # what numpy loads at its first call is no part of the measure
    tracemalloc.start()
    known, counts = toxicity.document_counts(examples)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < sum(map(len, examples)) / 8
    expected = np.bincount(np.concatenate([np.unique(np.frombuffer(x, "<u4")) for x in examples]))
    assert known.tolist() == np.flatnonzero(expected).tolist()
    assert counts.tolist() == expected[expected > 0].tolist()
