"""What the counts of word runs cost when they are moved."""

from __future__ import annotations

import random

import numpy as np

from clicklens.llm import language_model


def test_runs_take_few_bytes_and_come_back():
    # Made-up words, of which hardly any two follow each other twice.
    rng = random.Random(1)
    text = " ".join("".join(rng.choices("abcdefghij", k=4)) for _ in range(100_000))
    runs, n = language_model._count({1: [language_model._run_hashes(3)(text.encode())]})
    sent = [language_model._pack(x) for x in (runs, n)]
    assert (language_model._unpack(sent[:1], np.uint64) == runs).all()
    assert (language_model._unpack(sent[1:], np.int64) == n).all()
    assert sum(map(len, sent)) < 6 * len(runs)


def test_empty_texts_come_back():
    assert language_model._restored(language_model._squeezed(b"")) == b""
