"""Phrases against counts of every run of words in a few made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from clicklens.llm import phrases


def by_counting_all(rows, least, absorbed, best):
    """The ranked phrases of each language, from the counts of all runs of up to four words."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(
                tuple(words[i: i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        ranked = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * n >= absorbed * a and
                   any(q[i: i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, n in frequent.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def made_up_rows():
    rng = random.Random(4)
    words = ["Of", "the", "ka", "É", "é", "lo\x1cmi", "nu", "日本"]
    rows = [(rng.choice(["en", "de", None, "und"]),
             "".join(rng.choices(words, range(8, 0, -1))[0] + rng.choice([" ", " ", " ", "\t ", "  ", ". ", ",", "\n", "\r"])
                     for _ in range(rng.randrange(120)))) for _ in range(200)]
    return rows + [("en", None), ("", ""), ("fr", "new york city hall " * 40), ("fr", "new york! " * 3)]


def test_phrases_equal_a_full_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "STRETCH", 3000)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(4)
    for best in (7, 2000):
        found = phrases.collocations(docs, best=best)
        assert sorted(map(tuple, found.collect())) == by_counting_all(rows, 30, 80, best)


def test_counts_beyond_64_bits_stay_exact(spark):
    big = 6_000_000_000_000_000_000
    runs = spark.createDataFrame([("en", "a", 1, big + 3), ("en", "b", 1, big + 9), ("en", "a b", 2, big)],
                                 "lang string, phrase string, size int, n long")
    row = phrases.cut_scores(runs, 2_000_000).first()
    assert (row.a, row.score) == (big, 2_000_000 * big // (2 * big + 12))


def test_a_table_without_texts_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
