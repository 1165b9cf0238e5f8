"""Phrases of words that occur together more often than apart, by language.

Runs of words are counted level by level: a run can only be frequent if both runs
that are one word shorter are. A bit table of fixed size tells which surely aren't,
so that later passes over the texts send few runs, each once for a stretch of text,
with its count.

The frequent runs form count streams in two orders. In prefix order a run meets the
counts of its beginnings, in suffix order those of its endings; both are sorted and
merged in lockstep (sort-merge joins, nothing is looked up in a hash table). The same
streams give the most frequent run that has one word more at either side.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.tables import stored

#: Characters that end a piece; no phrase reaches across them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
TO_PIECES = bytes.maketrans(BREAKS + b"\t", b"." * len(BREAKS) + b" ")
#: Characters of text whose runs are counted together before they are sent.
STRETCH = 16 << 20
#: Rows of counts in a batch.
ROWS_SENT = 20_000
#: Bits of the table of frequent runs: 8 MB, however many runs there are.
BITS = 1 << 26
#: Slices of a language whose best phrases are found first.
SLICES = 64
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_and_breaks(text: str) -> list[bytes]:
    """The words of a text, A-Z lower-cased, with a full stop wherever a piece ends."""
    return text.encode("utf-8").lower().translate(TO_PIECES).replace(b".", b" . ").split()


def run_hashes(lang: str, words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, given by their hashes."""
    last = max(0, len(words) - size + 1)
    out = np.full(last, xxhash.xxh3_64_intdigest(lang), np.uint64)
    for k in range(size):
        out = (out ^ words[k: k + last]) * MIX
        out ^= out >> np.uint64(31)
    return out


class Stretch:
    """The texts of one language that are counted together, as numbers of their distinct words."""

    def __init__(self):
        self.ids: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.ids[b"."]  # has the number 0
        self.texts: list[np.ndarray] = []

    def add(self, text: str) -> None:
        words = words_and_breaks(text)
        words.append(b".")
        self.texts.append(np.fromiter(map(self.ids.__getitem__, words), np.int32, len(words)))

    def count(self, lang: str, size: int, frequent: np.ndarray | None) -> tuple[pa.Array, np.ndarray]:
        """The distinct runs of ``size`` words that may be frequent, and how often the texts have them."""
        at = np.concatenate(self.texts).astype(np.int64)
        words = pa.array(list(self.ids), pa.binary()).cast(pa.string())
        if size == 1:
            return words[1:], np.bincount(at, minlength=len(words))[1:]
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.ids), np.uint64, len(words))[at]
        place = run_hashes(lang, hashes, size - 1) & np.uint64(BITS - 1)
        known = (frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        breaks = np.append(0, np.cumsum(at == 0))
        starts = np.flatnonzero(known[:-1] & known[1:] & (breaks[size:] == breaks[:-size]))
        runs = at[starts]
        for k in range(1, size):  # numbers of the runs so far stay small, so no product passes 64 bits
            if k > 1:
                runs = np.unique(runs, return_inverse=True)[1]
            runs = runs * len(words) + at[starts + k]
        _, first, n = np.unique(runs, return_index=True, return_counts=True)
        first = starts[first]
        return pc.binary_join_element_wise(*(words.take(pa.array(at[first + k])) for k in range(size)), " "), n


def count_runs(docs: DataFrame, size: int, frequent: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``n``: runs of ``size`` words in all of ``docs``.

    With the table ``frequent`` of the runs that are one word shorter, runs that can't be frequent are left out.
    """
    sent = docs.sparkSession.sparkContext.broadcast(frequent)

    def flush(held: dict[str, Stretch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in held.items():
            runs, n = texts.count(lang, size, sent.value)
            for k in range(0, len(runs), ROWS_SENT):
                part = runs[k: k + ROWS_SENT]
                yield pa.record_batch([pa.repeat(lang, len(part)), part, pa.array(n[k: k + ROWS_SENT])],
                                      ["lang", "phrase", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, gathered = defaultdict(Stretch), 0
        for batch in batches:
            for lang, text in zip(*batch.columns):
                text = text.as_py()
                held[lang.as_py()].add(text)
                gathered += len(text)
                if gathered >= STRETCH:
                    yield from flush(held)
                    held, gathered = defaultdict(Stretch), 0
        yield from flush(held)

    texts = docs.select(F.coalesce("lang", F.lit("und")), "text").where("text is not null")
    return (texts.mapInArrow(run, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def bit_table(runs: DataFrame, size: int) -> np.ndarray:
    """A table of ``BITS`` bits in which those of all ``runs`` of ``size`` words are set."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [run_hashes(lang, np.array([xxhash.xxh3_64_intdigest(w) for w in phrase.split(" ")], np.uint64), size)[0]
                     for lang, phrase in zip(*(c.to_pylist() for c in batch.columns))]
            bits = (np.array(found, np.uint64) & np.uint64(BITS - 1)).astype(np.int64)
            yield pa.record_batch([pa.array(bits >> 6), pa.array(bits & 63)], ["word", "bit"])

    words = (runs.select("lang", "phrase").mapInArrow(place, "word long, bit long")
             .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, cast(bit as int)))").alias("bits")).toArrow())
    table = np.zeros(BITS // 64, np.int64)  # one row for each 64 bits at most
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint8)


def exact(name: str) -> Column:
    """A count as a number that doesn't overflow when multiplied."""
    return F.col(name).cast("decimal(20,0)")


def cut_scores(runs: DataFrame, scale: int) -> DataFrame:
    """``lang``, ``phrase``, ``a``, ``l``, ``r``, ``score`` and ``longer`` of all ``runs`` of several words.

    ``runs`` has ``lang``, ``phrase``, ``size`` and ``n`` of all frequent runs, single words too. ``score`` is that of
    the worst cut (of equal ones the first), ``longer`` the count of the most frequent run with one word more.
    """
    counts = runs.select("lang", "phrase", "n")
    cuts = (runs.where("size > 1").withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
            .select("lang", "phrase", F.col("n").alias("a"), "k", "size",
                    F.expr("substring_index(phrase, ' ', k)").alias("head"),
                    F.expr("substring_index(phrase, ' ', k - size)").alias("tail")))
    by_prefix = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")).hint("merge")
    by_suffix = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")).hint("merge")
    scored = (cuts.join(by_prefix, ["lang", "head"]).join(by_suffix, ["lang", "tail"])
              .withColumn("scaled", exact("a") * F.lit(scale).cast("decimal(10,0)"))
              .withColumn("parts", exact("l") + exact("r"))
              .withColumn("score", F.expr("scaled div parts")))
    worst = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    extended = (cuts.where("k = size - 1").select("lang", F.col("head").alias("phrase"), "a")
                .unionByName(cuts.where("k = 1").select("lang", F.col("tail").alias("phrase"), "a"))
                .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    return (worst.join(extended.hint("merge"), ["lang", "phrase"], "left")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", "longer"))


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, absorbed: int = 80, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``docs`` has ``lang`` (null counts as ``und``) and ``text`` (null counts as empty); other columns are ignored and
    repeated rows count each. ``a`` is how often the phrase of 2 to ``longest`` words occurs, at least ``least`` times,
    ``l`` and ``r`` how often its parts do at the cut where ``2000000 a / (l + r)``, rounded down, is least, and ``n``
    how many words the language has. A phrase is left out if a longer frequent one has ``absorbed`` percent of its
    occurrences. Equal scores are ranked by ``a``, then by the phrase's bytes. A table without such phrases gives none.
    """
    words = stored(count_runs(docs, 1), "phrase-words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
    levels = [words.where(F.col("n") >= least)]
    for size in range(2, longest + 1):
        known = bit_table(levels[-1], size - 1)
        levels.append(stored(count_runs(docs, size, known).where(F.col("n") >= least), f"phrases-{size}"))
    runs = reduce(DataFrame.unionByName, (t.withColumn("size", F.lit(k)) for k, t in enumerate(levels, 1)))

    # runs with two more words are no more frequent than one with one more, and that is frequent too
    kept = stored(cut_scores(runs, 2_000_000).where(
        F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * absorbed)), "phrase-scores")
    order = F.desc("score"), F.desc("a"), "phrase"
    by_slice = Window.partitionBy("lang", "slice").orderBy(*order)
    some = (kept.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(SLICES)))
            .withColumn("rank", F.row_number().over(by_slice)).where(F.col("rank") <= best))
    return (some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score"))
