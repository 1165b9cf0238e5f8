"""Token ids as compact files: canonical Huffman codes of limited length.

A token file is a Parquet table of independent blocks. Every document's codes
start at a byte of their own, and a checkpoint gives the bit offset of every
``STRIDE``-th id. Decoding therefore reads all stretches of a block side by
side, one id of each per step, by looking up the next ``LONGEST`` bits in a
table. Code lengths come from the counts of ids in the whole corpus; the codes
follow from the lengths, so the lengths are all that a reader needs.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.tables import BATCH_ROWS, map_batches, stored
from clicklens.llm.tokenize import once, ship_file, text_encoder
from clicklens.session import new_run_dir

LONGEST, STRIDE = 16, 256
#: Bytes of codes that a block gathers before it is written, and those of a file.
BLOCK_BYTES, FILE_BYTES = 1 << 20, 128 << 20


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of an optimal prefix code of at most ``longest`` bits, by package-merge.

    An id that never occurs has length 0; a single id gets one bit.
    """
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids do not fit into codes of {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    coins = counts[used].astype(np.float64)
    levels, row = [], coins
    for _ in range(longest - 1):
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(1)
        row = np.concatenate([coins, pairs])
        order = np.argsort(row, kind="stable")
        levels.append(order < len(coins))  # which items of this level are coins, not packages
        row = row[order]
    take = 2 * len(used) - 2
    for is_coin in reversed(levels):
        chosen = int(is_coin[:take].sum())
        lengths[used[:chosen]] += 1
        take = 2 * (take - chosen)
    lengths[used[:take]] += 1
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    steps = 1 << (LONGEST - lengths[order])
    codes = np.zeros(len(lengths), np.int64)
    codes[order] = (np.cumsum(steps) - steps) >> (LONGEST - lengths[order])
    return codes


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The id and the code length for every value of the next ``LONGEST`` bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    ids = np.repeat(order, 1 << (LONGEST - lengths[order]))
    ids = np.concatenate([ids, np.zeros((1 << LONGEST) - len(ids), np.int64)])
    return ids, lengths[ids]


def pack(documents: list[np.ndarray], codes: np.ndarray, lengths: np.ndarray) -> list[tuple[bytes, np.ndarray]]:
    """For each document, the bits of its ids, padded to whole bytes, and the bit offset of each stretch."""
    ids = np.concatenate([np.zeros(0, np.uint16), *documents])
    size = lengths[ids]
    last = np.cumsum([0, *map(len, documents)])
    ends = np.append(0, np.cumsum(size))
    n_bytes = (np.diff(ends[last]) + 7) // 8
    starts = np.append(0, np.cumsum(n_bytes))
    at = ends[:-1] + np.repeat(8 * starts[:-1] - ends[last[:-1]], np.diff(last))
    bits = codes[ids] << (24 - size - (at & 7))  # a code touches three bytes at most
    first, out = at >> 3, np.zeros(starts[-1] + 3)
    for k in range(3):
        out += np.bincount(first + k, (bits >> (16 - 8 * k)) & 255, len(out))  # codes share no bit
    packed = out.astype(np.uint8).tobytes()
    return [(packed[a:b], at[i:j:STRIDE] - 8 * a) for a, b, i, j in zip(starts, starts[1:], last, last[1:])]


def unpack(data: bytes, offsets: np.ndarray, counts: np.ndarray, table) -> np.ndarray:
    """The ids of all stretches, in order; stretch i has ``counts[i]`` ids from bit ``offsets[i]``."""
    symbols, sizes = table
    raw = np.frombuffer(data + b"\0\0\0", np.uint8).astype(np.int64)
    window = (raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]
    out = np.zeros((len(counts), int(counts.max(initial=0))), np.int64)
    order = np.argsort(-counts, kind="stable")  # stretches that end drop off at the back
    at = offsets[order].astype(np.int64)
    live = np.searchsorted(-counts[order], -np.arange(out.shape[1]), side="left")
    for k, n in enumerate(live):
        at = at[:n]
        look = (window[at >> 3] >> (8 - (at & 7))) & 0xFFFF
        out[order[:n], k] = symbols[look]
        at = at + sizes[look]
    return out[np.arange(out.shape[1]) < counts[:, None]]


def stretches(n_tokens: np.ndarray) -> np.ndarray:
    """How many ids each stretch of documents of these lengths has."""
    per_doc = -(-n_tokens // STRIDE)
    counts = np.full(int(per_doc.sum()), STRIDE)
    last = np.cumsum(per_doc) - 1
    full = per_doc > 0
    counts[last[full]] = (n_tokens - (per_doc - 1) * STRIDE)[full]
    return counts


def encode_texts(docs: DataFrame, vocabulary_path: str, end_id: int) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (16 bits each) of every whole text and ``end_id``.

    A null text counts as an empty one. Rows are kept as they are, repeated ones too.
    """
    vocabulary = ship_file(docs.sparkSession, vocabulary_path)

    def make():
        encode = once(("ids", vocabulary_path), lambda: text_encoder(vocabulary.value))
        end = np.array([end_id], "<u2").tobytes()

        def apply(batch):
            ids = [x.tobytes() + end for x in encode([t or "" for t in batch.column(1).to_pylist()])]
            yield pa.record_batch([batch.column(0), pa.array([len(x) // 2 for x in ids], pa.int64()),
                                   pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])
        return apply

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make,
                       "doc_id long, n_tokens long, ids binary")


def count_ids(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in the corpus: one count for each id of the vocabulary."""
    def count(batches):
        once("count", lambda: None)  # a worker that has encoded texts needs its vocabulary no longer
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                ids = b"".join(batch.column(0).slice(at, BATCH_ROWS).to_pylist())
                total += np.bincount(np.frombuffer(ids, "<u2"), minlength=1 << 16)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = np.zeros(1 << 16, np.int64)
    for row in tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").sum("n").collect():
        counts[row[0]] = row[1]
    return counts


def write_token_file(tokens: DataFrame, path: str) -> None:
    """Write ``tokens`` (see :func:`encode_texts`) in ascending ``doc_id`` order.

    The rows should come from a stored table, as they are read three times: for
    the counts, for the order, and for the codes. A row without a ``doc_id`` comes first.
    """
    spark = tokens.sparkSession
    lengths = code_lengths(count_ids(tokens))
    codes = canonical_codes(lengths)
    size = tokens.agg(F.sum("n_tokens")).first()[0] or 0
    files = max(1, round(size * 1.5 / FILE_BYTES), min(spark.sparkContext.defaultParallelism, size // 100_000))
    steps = [k / files for k in range(1, files)]
    cuts = sorted(set(tokens.approxQuantile("doc_id", steps, 0.1 / files))) if steps else []
    bucket = F.lit(0)
    for step in range(0, len(cuts), 1000):
        some = F.array(*[F.lit(int(c)) for c in cuts[step: step + 1000]])
        bucket = bucket + F.size(F.filter(some, lambda c: F.col("doc_id") > c))
    tokens = tokens.withColumn("part", F.when(F.col("doc_id").isNull(), 0).otherwise(bucket).cast("int"))
    before, starts = 0, {}
    for part, n in sorted(tuple(r) for r in tokens.groupBy("part").sum("n_tokens").collect()):
        starts[part], before = before, before + n

    def make():
        def apply(batch):
            packed = pack([np.frombuffer(x, "<u2") for x in batch.column("ids").to_pylist()], codes, lengths)
            yield pa.record_batch(
                [batch.column("part"), batch.column("doc_id"), batch.column("n_tokens"),
                 pa.array([p[0] for p in packed], pa.binary()),
                 pa.array([p[1] for p in packed], pa.list_(pa.int64()))], ["part", "doc_id", "n_tokens", "bits", "at"])
        return apply

    def blocks(batches):
        part, first, held, size = None, 0, [], 0

        def block():
            ids, n, bits, at = zip(*held)
            base = np.cumsum([0, *map(len, bits)])[:-1] * 8
            offsets = np.concatenate([np.asarray(a, np.int64) + b for a, b in zip(at, base)])
            return pa.record_batch(
                [pa.array([first]), pa.array([ids], pa.list_(pa.int64())), pa.array([n], pa.list_(pa.int64())),
                 pa.array([offsets], pa.list_(pa.int64())), pa.array([b"".join(bits)], pa.binary())],
                ["start", "doc_ids", "n_tokens", "checkpoints", "bits"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (row[0] != part or size >= BLOCK_BYTES):
                    yield block()
                    first, held, size = first + sum(h[1] for h in held), [], 0
                if row[0] != part:
                    part, first = row[0], starts[row[0]]
                held.append(row[1:])
                size += len(row[3])
        if held:
            yield block()

    (map_batches(tokens.select("part", "doc_id", "n_tokens", "ids"), make,
                 "part int, doc_id long, n_tokens long, bits binary, at array<long>")
     .repartitionById(len(cuts) + 1, "part").sortWithinPartitions("part", "doc_id")
     .mapInArrow(blocks, "start long, doc_ids array<long>, n_tokens array<long>, checkpoints array<long>, bits binary")
     .write.option("compression", "none").parquet(f"{path}/blocks"))
    (spark.createDataFrame([(lengths.astype(np.uint8).tobytes(),)], "lengths binary")
     .write.parquet(f"{path}/code"))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (32 bits each)."""
    code = bytes(spark.read.parquet(f"{path}/code").first()[0])

    def decode(batches):
        table = once(("code", code), lambda: decoding_table(np.frombuffer(code, np.uint8).astype(np.int64)))
        for batch in batches:
            for k in range(batch.num_rows):  # one block at a time
                start, doc_ids, n, at, bits = (c[k].as_py() for c in batch.columns)
                n = np.array(n, np.int64)
                ids = unpack(bits, np.array(at), stretches(n), table).astype("<u4")
                ends = np.cumsum(n)
                yield pa.record_batch(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + ends - n), pa.array(n),
                     pa.array([ids[e - k: e].tobytes() for e, k in zip(ends, n)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (spark.read.parquet(f"{path}/blocks").select("start", "doc_ids", "n_tokens", "checkpoints", "bits")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))


def token_file_digest(docs: DataFrame, vocabulary_path: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs``, write them as a token file, read it back and describe each document."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "token-file")
    write_token_file(stored(encode_texts(docs, vocabulary_path, end_id), "token-ids"), path)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
