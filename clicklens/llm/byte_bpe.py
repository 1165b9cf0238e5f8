"""Byte-level BPE as a monoid: encodings of neighbouring parts are joined, up a tree.

A sequence of tokens is the encoding of its bytes exactly if every two
neighbours are the encoding of theirs. So two encodings are joined by
re-encoding a window around their border, which grows until the tokens at both
of its edges fit their outer neighbours; all tokens further out then stand.
The result equals merging the whole piece by rank from single bytes.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.tables import map_batches
from clicklens.llm.tokenize import OTHER_SPACE, PIECE, Remembered, once, ship_file

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that are merged directly; longer pieces, many a word among them, are halved.
LEAF = 12
#: Bytes from which on a window's pairs are kept in a heap.
LONG_WINDOW = 192
#: Tokens that are decoded at once; longer lists are halved.
DECODED_AT_ONCE = 4096
NONE = 1 << 60


class BytePairEncoding:
    """Encoding and decoding by the lines ``base64(token) rank`` of a rank file."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        pairs = [line.split() for line in rank_file.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.fits = Remembered(lambda pair: self.merge(pair[0] + pair[1]) == list(pair), 100_000)
        self.pieces = Remembered(self._piece_ids)

    def merge(self, data: bytes) -> list[bytes]:
        """Tokens of ``data``: again and again, the leftmost pair of the lowest rank becomes one."""
        rank = self.ranks.get
        parts = [data[i: i + 1] for i in range(len(data))]
        if len(parts) > LONG_WINDOW:
            return self._merge_long(parts)
        pairs = [rank(a + b, NONE) for a, b in zip(parts, parts[1:])]
        while pairs and (low := min(pairs)) < NONE:
            i = pairs.index(low)
            parts[i: i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], NONE)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], NONE)
        return parts

    def _merge_long(self, parts: list) -> list[bytes]:
        """The same with a heap of pairs, for windows that grew long."""
        rank, n = self.ranks.get, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, parts[i], parts[i + 1]) for i in range(n - 1)
                if (r := rank(parts[i] + parts[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue  # one of the two has been merged meanwhile
            parts[i], parts[j], after[i] = a + b, None, after[j]
            if after[i] < n:
                before[after[i]] = i
            for x in (before[i], i):
                if x >= 0 and after[x] < n and (r := rank(parts[x] + parts[after[x]])) is not None:
                    heapq.heappush(heap, (r, x, parts[x], parts[after[x]]))
        return [p for p in parts if p is not None]

    def tree(self, data: bytes) -> list[bytes]:
        """Tokens of ``data``: those of its halves, joined."""
        if len(data) <= LEAF:
            return self.merge(data)
        half = len(data) // 2
        return self.join(self.tree(data[:half]), self.tree(data[half:]))

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of the bytes of two encodings in a row."""
        i = j = 1
        while True:
            i, j = min(i, len(left)), min(j, len(right))
            window = self.merge(b"".join(left[len(left) - i:] + right[:j]))
            left_fits = i == len(left) or self.fits[left[-i - 1], window[0]]
            right_fits = j == len(right) or self.fits[window[-1], right[j]]
            if left_fits and right_fits:
                return left[: len(left) - i] + window + right[j:]
            i, j = i if left_fits else 2 * i, j if right_fits else 2 * j

    def _piece_ids(self, text: str) -> bytes:
        ids = []
        for match in self.split(text):
            data = match.encode("utf-8")
            whole = self.ranks.get(data)
            ids += [whole] if whole is not None else [self.ranks[t] for t in self.tree(data)]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` (32 bits each); every match of the split pattern is encoded by itself."""
        if OTHER_SPACE.search(text):
            return self._piece_ids(text)
        return b"".join(map(self.pieces.__getitem__, PIECE.findall(text)))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of ``ids``: those of the two halves in a row."""
        if len(ids) <= DECODED_AT_ONCE:
            return b"".join(map(self.tokens.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def encode_and_decode(docs: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (binary, 32 bits each) and ``decoded`` bytes of every whole text.

    A null text counts as an empty one, which has no ids. Each row is handled
    by itself, so repeated rows and a missing ``doc_id`` are kept as they are.
    """
    ranks = ship_file(docs.sparkSession, rank_path)

    def make() -> Callable:
        bpe = once(("bpe", rank_path), lambda: BytePairEncoding(ranks.value))

        def apply(batch):
            ids = [bpe.encode(text or "") for text in batch.column(1).to_pylist()]
            decoded = [bpe.decode(np.frombuffer(x, "<u4").tolist()) for x in ids]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())],
                                  ["doc_id", "ids", "decoded"])
        return apply

    return map_batches(docs.select("doc_id", "text"), make,
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")


def encoding_digest(docs: DataFrame, rank_path: str) -> DataFrame:
    """Length and hash of the ids of every text, and the hash of what they decode to."""
    return encode_and_decode(docs, rank_path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
