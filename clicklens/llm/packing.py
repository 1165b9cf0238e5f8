"""Packing documents into sequences of a fixed length by patterns of lengths.

Only the histogram of piece lengths reaches the driver: one count for each
possible length, whatever the corpus. There, patterns of two or three lengths
that fill a sequence exactly are fitted to the histogram by non-negative least
squares, rounded down, and what remains is packed best fit, longest first. The
result is a short list of runs, "the r-th piece of length L goes to sequence s
at offset o", by which every task places its own pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.tables import map_batches, stored
from clicklens.llm.tokenize import once, ship_file, text_encoder

#: Patterns tried for each longest length, and rounds of the fit.
SPLITS, ROUNDS = 24, 300
#: Pieces of one length that one task ranks.
RANKED_AT_ONCE = 200_000


def fit_patterns(histogram: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows of three lengths, 0 for none) and how often each is used.

    The counts are a non-negative least squares fit of the patterns' lengths to
    the histogram, by scaled gradient steps.
    """
    a = np.repeat(np.arange(-(-longest // 3), longest), SPLITS)
    rest = longest - a
    low = np.maximum(0, rest - a)  # no length is above a
    share = np.tile(np.arange(SPLITS), len(a) // SPLITS) / (2 * SPLITS)
    c = np.minimum(np.maximum(low, np.round(rest * share)), rest // 2).astype(np.int64)
    patterns = np.unique(np.stack([a, rest - c, c], 1), axis=0)
    there = (histogram[patterns] > 0) | (patterns == 0)
    patterns = patterns[there.all(1)]
    used = np.zeros(len(patterns))
    if not len(patterns):
        return patterns, used.astype(np.int64)
    real = (patterns > 0).astype(float)
    flat, shape = patterns.ravel(), patterns.shape
    share_of_length = np.maximum(np.bincount(flat, real.ravel(), len(histogram)), 1)
    for _ in range(ROUNDS):
        made = np.bincount(flat, (used[:, None] * real).ravel(), len(histogram))
        error = ((histogram - made) / share_of_length)[flat].reshape(shape) * real
        used = np.maximum(0, used + error.sum(1) / real.sum(1))
    return patterns, np.floor(used).astype(np.int64)


def plan_sequences(histogram: np.ndarray, longest: int) -> np.ndarray:
    """Runs ``(length, first rank, count, first sequence, offset)`` that place all pieces.

    ``histogram[n]`` is the number of pieces of ``n`` ids, up to ``longest``.
    The number of runs depends on the number of lengths, not of pieces.
    """
    left = histogram.astype(np.int64).copy()
    placed = np.zeros_like(left)
    runs: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def put(length: int, count: int, sequence: int, offset: int) -> None:
        runs.append((length, int(placed[length]), count, sequence, offset))
        placed[length] += count
        left[length] -= count

    patterns, used = fit_patterns(left, longest)
    for k in np.argsort(-used, kind="stable"):
        if not used[k]:
            break
        lengths = [int(n) for n in patterns[k] if n]
        count = min(int(used[k]), *(int(left[n]) // lengths.count(n) for n in lengths))
        if count > 0:
            offset = 0
            for n in lengths:
                put(n, count, sequences, offset)
                offset += n
            sequences += count

    gaps: list[tuple[int, int, int]] = []  # (free ids, first sequence, sequences), ascending
    for length in range(longest, 0, -1):
        while left[length]:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                free, first, count = gaps.pop(at)
            else:
                copies = min(longest // length, int(left[length]))
                free, first, count = longest, sequences, int(left[length]) // copies
                sequences += count
            copies = min(free // length, max(1, int(left[length]) // count))
            now = min(count, int(left[length]))
            for copy in range(copies):
                put(length, now, first, longest - free + copy * length)
            if now < count:
                insort(gaps, (free, first + now, count - now))
            if free - copies * length:
                insort(gaps, (free - copies * length, first, now))
    return np.array(runs, np.int64).reshape(-1, 5)


def cut_pieces(docs: DataFrame, vocabulary_path: str, end_id: int, longest: int, keep_ids: bool = True) -> DataFrame:
    """Pieces of at most ``longest`` ids of every whole text and ``end_id``.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length``, ``ids_crc32`` and, with ``keep_ids``, ``ids`` (16
    bits each). A null text counts as empty: one piece with the end id.
    """
    vocabulary = ship_file(docs.sparkSession, vocabulary_path)

    def make() -> Callable:
        encode = once(("ids", vocabulary_path), lambda: text_encoder(vocabulary.value))

        def apply(batch):
            rows = []
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(texts)):
                ids = np.append(ids, np.uint16(end_id))
                for k, at in enumerate(range(0, len(ids), longest)):
                    part = ids[at: at + longest]
                    rows.append((doc_id, k, at, len(part), zlib.crc32(part.astype("<u4").tobytes()),
                                 part.tobytes() if keep_ids else None))
            columns = list(zip(*rows))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)],
                                  ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
        return apply

    pieces = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make,
                         "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")
    return pieces if keep_ids else pieces.drop("ids")


def pack_pieces(pieces: DataFrame, longest: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: in as few sequences as the patterns give.

    ``pieces`` has a ``length`` from 1 to ``longest`` and the columns of
    :func:`cut_pieces`; it should be a stored table, as it is read twice. Pieces
    of one length are ranked in slices, so that a common length is no one
    task's work. Equal rows are placed one by one.
    """
    counts = pieces.groupBy("length").count().collect()  # at most ``longest`` rows
    histogram = np.zeros(longest + 1, np.int64)
    for length, n in counts:
        histogram[length] = n
    runs = plan_sequences(histogram, longest)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    runs_sent = pieces.sparkSession.sparkContext.broadcast(runs)

    slices = max(1, int(histogram.max()) // RANKED_AT_ONCE)
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)).cast("int"))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    first = (sliced.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n"))
             .select("length", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank")))
    order = Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (sliced.withColumn("rank", F.row_number().over(order) - 1).join(first, ["length", "slice"])
              .select(*pieces.columns, (F.col("rank") + F.col("first_rank")).alias("rank")))

    def make() -> Callable:
        length, first_rank, _, sequence, offset = runs_sent.value.T
        key = (length << 44) + first_rank

        def apply(batch):
            *kept, rank = batch.columns
            rank = rank.to_numpy()
            run = np.searchsorted(key, (batch.column("length").to_numpy() << 44) + rank, "right") - 1
            yield pa.record_batch([*kept, pa.array(sequence[run] + rank - first_rank[run]), pa.array(offset[run])],
                                  [*batch.schema.names[:-1], "sequence_id", "offset"])
        return apply

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return map_batches(ranked, make, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary_path: str, end_id: int = 1, longest: int = 4096,
                   keep_ids: bool = True) -> DataFrame:
    """Tokenize whole texts and pack them; only documents above ``longest`` ids are cut."""
    return pack_pieces(stored(cut_pieces(docs, vocabulary_path, end_id, longest, keep_ids), "pieces"), longest)
