"""Stupid-backoff scores of documents by the runs of words in all other documents.

Runs of one to ``order`` words are counted over the whole corpus. A document is
scored by what is left of every count without its own words, as otherwise
each of its runs would be known and odd texts would score best. A word scores
``count(run) / count(run without its last word)`` for the longest run ending in it
that is left, times ``BACKOFF`` for each longer one that isn't. The shortest run is
the word itself, whose share of all words is taken.

Documents are dealt to blocks by their ids. A block sends each of its distinct runs
once, packed by ranges of their hashes. What is added up for a range returns to the
blocks as bare counts in the same order, since a block can hash its texts again.
Texts and counts are compressed before they are moved, as they take most of the disk.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.tables import map_batches
from clicklens.llm.tokenize import Remembered, once

BACKOFF = 0.4
#: The count of a word that no other document has.
UNSEEN = 0.5
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a hash that tell runs apart; the other 8 stay zero, which spares a byte of each run that is sent.
KEPT = np.uint64(0xFFFFFFFFFFFFFF00)
#: Stands before the first word.
START = np.uint64(256)
#: The run of no words, which is counted once for each word.
EMPTY = 0
#: Bytes of text in a block, about; a range of hashes has about as many runs as a block.
BLOCK = 4 << 20


def _run_hashes(order: int) -> Callable[[bytes], list[np.ndarray]]:
    """A function from a text to the hashes of its runs of 1, 2, ... ``order`` words, each by its first word.

    Words are what ASCII white space divides, A-Z lower-cased. The first word follows a start mark.
    """
    known = once("words", lambda: Remembered(xxhash.xxh3_64_intdigest, 500_000))

    def of(text: bytes) -> list[np.ndarray]:
        words = text.lower().split()  # of bytes, so only ASCII counts
        if not words:
            return []
        words = np.append(START, np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
        runs = [words]
        for size in range(2, min(order, len(words)) + 1):
            longer = (runs[-1][:-1] ^ np.uint64(size)) * MIX + words[size - 1:]
            runs.append((longer ^ longer >> np.uint64(29)) * MIX)
        return [r & KEPT for r in runs]
    return of


def _squeezed(data: bytes) -> bytes:
    """``data`` compressed, after its length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _length(squeezed: bytes) -> int:
    return int.from_bytes(squeezed[:8], "little")


def _restored(squeezed: bytes) -> bytes:
    return pa.decompress(squeezed[8:], _length(squeezed), "zstd", asbytes=True)


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, first all their lowest bytes, then the next ones, which compresses better."""
    return _squeezed(numbers.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack(packed: list[bytes], kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(_restored(p), np.uint8).reshape(8, -1).T for p in packed]).copy().view(kind).ravel()


def _documents(block: pa.Table, order: int) -> dict[int, list[list[np.ndarray]]]:
    """The runs of each text that has words, by ``doc_id``."""
    hashes, found = _run_hashes(order), {}
    for doc_id, text in zip(block["doc_id"].to_pylist(), block["text"].to_pylist()):
        mine = found.setdefault(doc_id, [])
        if runs := hashes(_restored(text)):
            mine.append(runs)
    return found


def _count(documents: dict[int, list[list[np.ndarray]]]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct runs of a block and how often it has them; the first is the empty run."""
    texts = [t for d in documents.values() for t in d]
    runs, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *(r for t in texts for r in t)]), return_counts=True)
    return np.append(np.uint64(EMPTY), runs), np.append(sum(len(t[0]) - 1 for t in texts), n).astype(np.int64)


def count_runs(blocks: DataFrame, order: int, ranges: int) -> DataFrame:
    """``block``, ``range`` and ``totals``: how often the corpus has the block's distinct runs, in their order."""
    def send(block: pa.Table) -> pa.Table:
        runs, n = _count(_documents(block, order))
        place = (runs >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        used, starts = np.unique(place, return_index=True)
        cuts = list(zip(starts, [*starts[1:], len(runs)]))
        return pa.table({"block": pa.array([block["block"][0].as_py()] * len(used), pa.int64()),
                         "range": pa.array(used.astype(np.int64)),
                         "runs": pa.array([_pack(runs[a:b]) for a, b in cuts], pa.binary()),
                         "n": pa.array([_pack(n[a:b]) for a, b in cuts], pa.binary())})

    def add_up(sent: pa.Table) -> pa.Table:
        packed = sent["runs"].to_pylist()
        _, run, n = np.unique(_unpack(packed, np.uint64), return_inverse=True, return_counts=True)
        sums = np.zeros(len(n), np.int64)
        np.add.at(sums, run, _unpack(sent["n"].to_pylist(), np.int64))
        ends = np.cumsum([_length(p) // 8 for p in packed])[:-1]
        return pa.table({"block": sent["block"], "range": sent["range"],
                         "totals": pa.array([_pack(t) for t in np.split(sums[run], ends)], pa.binary())})

    return (blocks.groupBy("block").applyInArrow(send, "block long, range long, runs binary, n binary")
            .groupBy("range").applyInArrow(add_up, "block long, range long, totals binary"))


def log_score(texts: list[list[np.ndarray]], runs: np.ndarray, totals: np.ndarray) -> tuple[int, float]:
    """Words and summed log score of a document, given its texts' runs and the corpus's counts of them.

    ``runs`` is sorted, has all runs of the document, and begins with the empty one.
    """
    n_words = sum(len(t[0]) - 1 for t in texts)
    if not n_words:
        return 0, 0.0
    own, n_own = np.unique(np.concatenate([r for t in texts for r in t]), return_counts=True)
    left = totals[np.searchsorted(runs, own)] - n_own
    score = 0.0
    for text in texts:
        counts = [left[np.searchsorted(own, r)] for r in text]
        best = np.log(np.maximum(counts[0][1:], UNSEEN) / max(1, totals[0] - n_words))
        for size in range(2, len(text) + 1):
            run, before = counts[size - 1], counts[size - 2][:-1]
            longer = np.log(np.maximum(run, 1) / np.maximum(before, 1))
            best[size - 2:] = np.where(run > 0, longer, np.log(BACKOFF) + best[size - 2:])
        score += best.sum()
    return n_words, float(score)


def score_documents(docs: DataFrame, order: int = 3) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (natural log, summed) and ``per_word``, its mean.

    Runs have up to ``order`` words. Documents without words have the score 0 and
    no mean. Rows that repeat a ``doc_id`` are one document; rows without one are left out.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(size // BLOCK, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def squeeze():
        def apply(batch):
            texts = [_squeezed(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([*batch.columns[:2], pa.array(texts, pa.binary())], ["block", "doc_id", "text"])
        return apply

    blocks = map_batches(docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("long").alias("block"), "doc_id",
                                     F.coalesce("text", F.lit("")).cast("binary").alias("text")),
                         squeeze, "block long, doc_id long, text binary")

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        documents = _documents(block, order)
        runs, _ = _count(documents)
        totals = _unpack(counts.sort_by("range")["totals"].to_pylist(), np.int64)
        scored = [log_score(texts, runs, totals) for texts in documents.values()]
        return pa.table({"doc_id": pa.array(list(documents), pa.int64()),
                         "n_words": pa.array([n for n, _ in scored], pa.int64()),
                         "log_score": pa.array([s for _, s in scored], pa.float64()),
                         "per_word": pa.array([s / n if n else None for n, s in scored], pa.float64())})

    return (blocks.groupBy("block").cogroup(count_runs(blocks, order, n_blocks).groupBy("block"))
            .applyInArrow(score, "doc_id long, n_words long, log_score double, per_word double"))
