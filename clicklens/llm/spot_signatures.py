"""SpotSigs: fingerprints of what follows common words.

Common words are spread evenly through running text but rare in menus and
lists. Each one is an anchor; it and the next content words form a signature.
Texts with few anchors would have few signatures, so single words are signatures as
well, of which fewer are taken the more anchors there are. A word's hash decides
whether it is taken, so that similar texts take the same ones.
The fingerprint is the set of a text's signatures, and the likeness of two
fingerprints is the Jaccard similarity of the sets.
"""

from __future__ import annotations

import base64
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.tables import map_batches
from clicklens.llm.tokenize import Remembered, once

#: Anchors: common words of English, German, French and Spanish.
COMMON = frozenset("""
    a an and are as at be by for from in is it of on or that the this to was with
    als auch auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du elle en est et la le les par pas pour que qui sur un une
    como con del el los las más no para por se su y""".split())
#: Content words in a signature, and bytes of its hash.
CHAIN, BYTES = 2, 3
#: Up to so many anchors, each word is a signature; with k times as many, one word in k * k is.
FEW = 12
MIX = np.uint64(0x9E3779B97F4A7C15)


def _word(word: str) -> int:
    """A hash of a word whose lowest bit tells common words."""
    bare = word.strip(".,;:!?\"'()")
    return xxhash.xxh3_64_intdigest(bare) & ~1 | (bare in COMMON)


def fingerprint(text: str | None) -> str:
    """The sorted signatures of a whole text, in base64, four characters each.

    A text without words has its own hash as the only one.
    """
    text = text or ""
    known = once("spots", lambda: Remembered(_word, 400_000))
    words = text.lower().split()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    common = (hashes & np.uint64(1)).astype(bool)
    content, anchors = np.flatnonzero(~common), np.flatnonzero(common)
    after = np.searchsorted(content, anchors)
    fits = after + CHAIN <= len(content)
    anchors, after = anchors[fits], after[fits]
    signatures = hashes[anchors]
    for k in range(CHAIN):
        signatures = (signatures ^ hashes[content[after + k]]) * MIX
        signatures ^= signatures >> np.uint64(32)
    share = min(1.0, (FEW / max(1, len(signatures))) ** 2)
    taken = hashes[(hashes >> np.uint64(1) & np.uint64(0xFFFFFFFF)) < share * 2 ** 32]
    signatures = np.append(signatures, taken * MIX)
    if not words:
        signatures = np.array([xxhash.xxh3_64_intdigest(text)], np.uint64)
    short = np.unique(signatures >> np.uint64(64 - 8 * BYTES)).astype(">u4")
    return base64.b64encode(short.view(np.uint8).reshape(-1, 4)[:, 4 - BYTES:].tobytes()).decode()


def likeness(a: str, b: str, least: float = 0.0) -> float:
    """The Jaccard similarity of two fingerprints, or 0 if their lengths alone keep it below ``least``."""
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    x, y = (np.pad(np.frombuffer(base64.b64decode(s), np.uint8).reshape(-1, BYTES), ((0, 0), (4 - BYTES, 0)))
            .copy().view(">u4").ravel() for s in (a, b))
    common = len(x) + len(y) - len(np.union1d(x, y))
    return common / max(1, len(x) + len(y) - common)


def add_fingerprints(rows: DataFrame, texts: dict[str, str], compare: dict[str, tuple[str, str]]) -> DataFrame:
    """Replace text columns by fingerprints and compare some of them.

    ``texts`` names the fingerprint column of each text column, ``compare`` the two
    fingerprint columns of each new likeness. The other columns stay.
    """
    names = rows.columns
    kept = [c for c in names if c not in texts]

    def make():
        def apply(batch):
            prints = {new: [fingerprint(t) for t in batch.column(names.index(old)).to_pylist()]
                      for old, new in texts.items()}
            alike = {new: [likeness(x, y) for x, y in zip(prints[a], prints[b])] for new, (a, b) in compare.items()}
            yield pa.record_batch([*(batch.column(names.index(c)) for c in kept),
                                   *(pa.array(v, pa.string()) for v in prints.values()),
                                   *(pa.array(v, pa.float64()) for v in alike.values())],
                                  [*kept, *prints, *alike])
        return apply

    kinds = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept]
    return map_batches(rows, make, ", ".join([*kinds, *(f"{c} string" for c in texts.values()),
                                              *(f"{c} double" for c in compare)]))


def find_alike(prints: DataFrame, queries: DataFrame, least: float = 0.5) -> DataFrame:
    """``query_id``, ``doc_id`` and ``likeness`` of all documents at least ``least`` like a query.

    Both tables have ``doc_id`` and ``fingerprint``. Fingerprints are divided into
    classes by length, so wide that a match lies in the same class or next to it.
    Within two classes, matches share one of their first signatures, of which so
    many are compared that none can be missed.
    """
    def parts(df: DataFrame, side: str) -> DataFrame:
        size = F.length("fingerprint") / 4
        first = F.expr(f"cast(length(fingerprint) / 4 as int) - cast(ceil({least} * length(fingerprint) / 4 - 1e-9) as int) + 1")
        return (df.where("fingerprint <> ''")
                .select(F.col("doc_id").alias(f"{side}_id"), F.col("fingerprint").alias(f"{side}_print"),
                        F.floor(F.log(size) / math.log(1 / least)).alias("class"),
                        F.explode(F.transform(F.sequence(F.lit(0), first - 1),
                                              lambda k: F.substring(F.col("fingerprint"), k * 4 + 1, F.lit(4))))
                        .alias("signature")))

    wanted = parts(queries, "query").withColumn("class", F.explode(F.array(*(F.col("class") + k for k in (-1, 0, 1)))))
    pairs = (wanted.join(parts(prints, "doc"), ["class", "signature"])
             .select("query_id", "doc_id", "query_print", "doc_print").dropDuplicates(["query_id", "doc_id"]))

    def make():
        def apply(batch):
            q, d, a, b = batch.columns
            alike = [likeness(x, y, least) for x, y in zip(a.to_pylist(), b.to_pylist())]
            found = pa.record_batch([q, d, pa.array(alike, pa.float64())], ["query_id", "doc_id", "likeness"])
            yield found.filter(pa.array([x >= least for x in alike]))
        return apply

    return map_batches(pairs, make, "query_id long, doc_id long, likeness double")
