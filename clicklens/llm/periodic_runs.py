"""Stretches of text that repeat a period, such as one sentence ten times in a row.

The words of many documents form one sequence, in which no document shares a word
with another. Prefix doubling sorts its suffixes; on the way, every dyadic block (2^k
words from a multiple of 2^k) gets the range of the suffix array that begins with it.
A wavelet tree over the suffix array answers where a block occurs next and where it did
last. In a run, both are one period away: occurrences in a neighbouring window form a
progression, whose difference is the period. Blocks that agree are joined and extended
word by word to the whole run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Least length of a run, in words and in periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words that are searched together; a longer document is searched by itself.
TOGETHER = 1 << 16
WHITE_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def sort_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array, and the dyadic blocks that occur more than once.

    A block is a column of: first word, length, and its range of the suffix array. ``words`` are numbers from 0.
    """
    n, size, blocks = len(words), 1, []
    order = np.argsort(words, kind="stable")
    key = words[order]
    while True:
        new = np.append(True, key[1:] != key[:-1])
        first = np.flatnonzero(new)  # of each class of equal blocks
        cls = np.cumsum(new) - 1
        rank = np.empty(n, np.int64)
        rank[order] = first[cls]
        ends = np.append(first[1:], n)
        if len(first) == n:
            return order, np.concatenate(blocks, 1) if blocks else np.zeros((4, 0), np.int64)
        at = np.arange(0, n - size + 1, size)
        low = rank[at]
        high = ends[cls[low]]
        often = high - low > 1
        blocks.append(np.stack([at, np.full(len(at), size), low, high])[:, often])
        # only suffixes that are still tied need sorting again
        tied = np.flatnonzero((ends - first)[cls] > 1)
        suffix = order[tied]
        after = np.where(suffix + size < n, rank[np.minimum(suffix + size, n - 1)] + 1, 0)
        again = rank[suffix] * (n + 1) + after
        by = np.argsort(again, kind="stable")
        order[tied] = suffix[by]
        key = rank[order] * (n + 1)
        key[tied] = again[by]
        size *= 2


def levels(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The levels of a wavelet tree, from the highest bit: how many of the first i values go left."""
    for bit in range(max(1, int(len(values) - 1).bit_length()) - 1, -1, -1):
        right = (values >> bit & 1).astype(bool)
        yield bit, np.append(0, np.cumsum(~right))
        values = np.concatenate([values[~right], values[right]])


def neighbours(suffixes: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The next larger and the next smaller value than ``at`` in ``suffixes[low:high]``, each -1 if there is none."""
    below, a, b = np.zeros(len(at), np.int64), low, high
    for bit, left in levels(suffixes):  # how many of the range are smaller
        a_left, b_left = left[a], left[b]
        right = (at >> bit & 1).astype(bool)
        below += np.where(right, b_left - a_left, 0)
        a, b = np.where(right, left[-1] + a - a_left, a_left), np.where(right, left[-1] + b - b_left, b_left)
    nth = np.concatenate([below + 1, below - 1])
    there = (nth >= 0) & (nth < np.tile(high - low, 2))
    a, b, nth = np.tile(low, 2)[there], np.tile(high, 2)[there], nth[there]
    value = np.zeros(len(nth), np.int64)
    for bit, left in levels(suffixes):  # the values of these ranks
        a_left, b_left = left[a], left[b]
        smaller = b_left - a_left
        right = nth >= smaller
        nth = np.where(right, nth - smaller, nth)
        value |= right.astype(np.int64) << bit
        a, b = np.where(right, left[-1] + a - a_left, a_left), np.where(right, left[-1] + b - b_left, b_left)
    found = np.full(2 * len(at), -1)
    found[there] = value
    return found[: len(at)], found[len(at):]


def periodic_runs(words: np.ndarray) -> np.ndarray:
    """All runs of ``words``, numbers from 0: rows of start, length and period, by start and period."""
    if len(words) < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    suffixes, (at, size, low, high) = sort_suffixes(words)
    later, earlier = neighbours(suffixes, at, low, high)
    found = []
    for one, other in ((at, later), (earlier, at)):
        period = other - one
        # a run shows at the shortest blocks that are no shorter than its period
        good = (one >= 0) & (period > size // 2) & (period <= size)
        found.append(np.stack([one, size, period])[:, good])
    start, size, period = np.concatenate(found, 1)
    runs = [_whole(words, start[size == s], int(s), period[size == s]) for s in np.unique(size)]
    return np.unique(np.concatenate([np.zeros((0, 3), np.int64), *runs]), axis=0)


def _whole(words: np.ndarray, start: np.ndarray, size: int, period: np.ndarray) -> np.ndarray:
    """The whole runs that contain blocks of ``size`` words which recur after their periods."""
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    new = np.append(True, (period[1:] != period[:-1]) | (start[1:] > start[:-1] + size))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    period = period[first]

    def matching(edge: np.ndarray, step: int) -> np.ndarray:
        """How many more words from ``edge`` on, in the direction of ``step``, recur after the period."""
        here = edge[:, None] + step * np.arange(size)
        there = here + period[:, None]
        inside = (here >= 0) & (there < len(words))
        same = inside & (words[np.where(inside, here, 0)] == words[np.where(inside, there, 0)])
        return np.where(same.all(1), size, same.argmin(1))

    begin = start[first]
    end = start[last] + size  # of the words that recur, of which a run has all but its last period
    begin, end = begin - matching(begin - 1, -1), end + matching(end, 1)
    length = end - begin + period
    good = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    return np.stack([begin, length, period], 1)[good]


def split_words(text: str) -> list[bytes]:
    """The words of a text, divided by ASCII white space."""
    return text.encode("utf-8").translate(WHITE_SPACE).split()


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, searched together."""
    numbers, ids = count(), []
    for words in texts:  # numbers go on, so texts share none
        known = defaultdict(numbers.__next__)
        ids.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
    starts = np.cumsum([0, *map(len, texts)])
    runs = periodic_runs(np.concatenate(ids))
    cuts = np.searchsorted(runs[:, 0], starts)
    return [runs[a:b] - (s, 0, 0) for a, b, s in zip(cuts, cuts[1:], starts)]


def collapse(words: list[bytes], runs: np.ndarray) -> str:
    """``words`` without what repeats: of each run only the first period stays, unless another run drops it."""
    if not len(runs):
        return b" ".join(words).decode("utf-8")
    change = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(words) + 1)
    change -= np.bincount(runs[:, 0] + runs[:, 1], minlength=len(words) + 1)
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(change)[:-1] == 0)]).decode("utf-8")


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period, in words) and ``collapsed``, the text without what they repeat.

    A run is a longest stretch in which words one period apart are equal, of at least ``LEAST_WORDS`` words and
    ``LEAST_PERIODS`` of its shortest periods. Words are whatever ASCII white space divides, as they are. Null, empty
    and blank texts have no runs. Each row is handled by itself, so repeated rows and missing ids stay; other columns
    are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    names = ("start", "length", "period")
    run_type = pa.list_(pa.struct([(n, pa.int64()) for n in names]))

    def search(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = runs_of_texts(texts)
        return pa.record_batch(
            [ids, pa.array([[dict(zip(names, r)) for r in x.tolist()] for x in runs], run_type),
             pa.array(map(collapse, texts, runs), pa.string())], ["doc_id", "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, n = batch.column(0), [], 0
            for k, text in enumerate(batch.column(1), 1):
                texts.append(split_words(text.as_py() or ""))
                n += len(texts[-1])
                if n >= TOGETHER or k == len(ids):
                    yield search(ids[k - len(texts): k], texts)
                    texts, n = [], 0

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def periodic_run_digest(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one of most periods, and hashes of all runs and of the collapsed text."""
    def more_periods(best: Column, r: Column) -> Column:
        return F.when(r.length * best.period > best.length * r.period, r).otherwise(best)

    best = F.reduce("runs", F.element_at("runs", 1), more_periods)
    lines = F.transform("runs", lambda r: F.concat(r.start, F.lit(","), r.length, F.lit(","), r.period, F.lit("\n")))
    return (find_periodic_runs(docs)
            .withColumn("best", F.when(F.size("runs") > 0, best))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
