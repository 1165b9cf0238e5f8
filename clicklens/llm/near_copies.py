"""Near copies by MinHash with tensored tables.

A table key needs ``2 * HALF`` minhash values to be selective, and many tables
are needed to miss nothing. Instead of values of its own for each table, every
document gets two small collections of ``HALVES`` half keys; each pair of a
half from one and a half from the other is a table. So ``2 * HALVES * HALF``
values (128) serve ``HALVES ** 2`` tables (256). Texts of similarity 0.8 miss
all of them once in 2,000 times, those of 0.85 once in 50,000.

Documents with equal sets are represented by one of them. A pair of halves is
formed only where the first half is shared between documents that aren't linked
already. In each round, every table compares one document of each component in it
with a few hubs, so comparisons grow with the number of documents, not with the square
of a group. The first hub is the document that shares most keys, later ones are drawn
anew, and no pair is compared twice. When hubs link few further documents, all pairs are
compared that tables still show between components. Every link is confirmed on the full sets.
Before a pair gets its sets, a few parity bits of both tell whether too many of their runs
differ, which rules out most pairs and no link. Between
rounds, components are only joined over short ways, which is cheap; all links together
give the exact ones.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.bit_filter import row_key, surplus_rows, without_rows
from clicklens.llm.components import components
from clicklens.llm.tables import map_batches, stored
from clicklens.llm.tokenize import Remembered, once
from clicklens.operators.membership import mark_possible

HALVES, HALF = 16, 4
#: First halves whose tables are used before all others; these then find most groups linked.
EARLY = 2
#: Another round of comparisons with hubs follows if the last one linked at least one in so many documents.
WORTHWHILE = 10
#: Hubs of a table in each round but the first.
HUBS = 4
#: Longs of parity bits of a document.
PARITY_LONGS = 16

MIX = np.uint64(0x9E3779B97F4A7C15)
_rng = np.random.default_rng(20)
XORS, FACTORS = (_rng.integers(0, 1 << 32, (2 * HALVES * HALF, 1), np.uint32) for _ in range(2))
FACTORS = FACTORS | np.uint32(1)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, given by their hashes.

    Fewer words are one run; no words give an empty set.
    """
    size = min(size, len(words))
    if not size:
        return np.zeros(0, np.uint64)
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = runs * MIX + words[k: len(words) - size + 1 + k]
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def half_keys(shingles: np.ndarray) -> np.ndarray:
    """The two collections of half keys, one after the other."""
    least = np.full(len(XORS), 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 4096):
        np.minimum(least, ((values[at: at + 4096] ^ XORS) * FACTORS).min(1), out=least)
    least = least.reshape(2 * HALVES, HALF).astype(np.uint64)
    keys = np.arange(2 * HALVES, dtype=np.uint64)
    for k in range(HALF):
        keys = (keys + least[:, k]) * MIX
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of ``64 * PARITY_LONGS`` places, whether an odd number of shingles falls there.

    Shingles that two sets share cancel out, so at most as many of these bits differ as shingles do.
    """
    places = 64 * PARITY_LONGS
    odd = np.bincount((shingles % np.uint64(places)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _word_hashes() -> Callable[[str | None], np.ndarray]:
    """Hashes of the words of a text: A-Z lower-cased, divided by ASCII white space."""
    known = once("words", lambda: Remembered(xxhash.xxh3_64_intdigest, 500_000))

    def of(text: str | None) -> np.ndarray:
        words = (text or "").encode("utf-8").lower().split()  # of bytes, so only ASCII counts
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    return of


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``row`` (its key), ``n_shingles``, ``set_key`` (equal for equal sets), and the half keys ``a`` and ``b``."""
    def make() -> Callable:
        hashes = _word_hashes()

        def apply(batch):
            n, key, a, b = [], [], [], []
            for row, text in zip(*(c.to_pylist() for c in batch.columns[1:])):
                found = shingle_hashes(hashes(text), words)
                n.append(len(found))
                halves = half_keys(found) if len(found) else np.zeros(0, np.int64)
                a.append(halves[:HALVES])
                b.append(halves[HALVES:])
                key.append(xxhash.xxh3_128_digest(found.tobytes() or b"empty %d" % row))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(key, pa.binary()),
                                   pa.array(a, pa.list_(pa.int64())), pa.array(b, pa.list_(pa.int64()))],
                                  ["doc_id", "row", "n_shingles", "set_key", "a", "b"])
        return apply

    return map_batches(docs.select(F.col("doc_id").cast("long"), row_key().alias("row"), "text"), make,
                       "doc_id long, row long, n_shingles long, set_key binary, a array<long>, b array<long>")


def full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``id`` (the row's key), ``n``, ``parity`` and ``shingles`` of at least the rows whose ``id`` is in ``ids``."""
    def make() -> Callable:
        hashes = _word_hashes()

        def apply(batch):
            sets = [shingle_hashes(hashes(t), words) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(map(len, sets), pa.int64()),
                                   pa.array(map(parities, sets), pa.list_(pa.int64())),
                                   pa.array((x.tobytes() for x in sets), pa.binary())], ["id", "n", "parity", "shingles"])
        return apply

    rows = mark_possible(docs.select(row_key().alias("id"), "text"), F.col("id"), ids)
    return map_batches(rows.where("possible").select("id", "text"), make,
                       "id long, n long, parity array<long>, shingles binary")


def may_be_near(percent: int) -> Column:
    """Whether sets of ``n`` and ``hub_n`` shingles can have ``percent`` of their union in common, by their parities."""
    differ = sum((F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("hub_parity")[k])) for k in range(PARITY_LONGS)), F.lit(0))
    return ((F.least("n", "hub_n") * 100 >= F.greatest("n", "hub_n") * percent)
            & (differ * (100 + percent) <= (F.col("n") + F.col("hub_n")) * (100 - percent)))


def _as_hubs(sets: DataFrame, *columns: str) -> DataFrame:
    return sets.select(F.col("id").alias("hub"), *(F.col(c).alias(f"hub_{c}") for c in columns))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``id``, ``hub`` whose sets have at least ``percent`` of their union in common."""
    def make() -> Callable:
        def apply(batch):
            good = []
            for x, y in zip(batch.column("shingles").to_pylist(), batch.column("hub_shingles").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = 0
                if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    common = len(x) - len(np.setdiff1d(x, y, assume_unique=True))
                good.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.record_batch([batch.column("id"), batch.column("hub")], ["id", "hub"]).filter(pa.array(good))
        return apply

    signs = ["n", "parity"]
    near = stored(pairs.join(sets.select("id", *signs), "id").join(_as_hubs(sets, *signs), "hub").where(may_be_near(percent))
                  .select("id", "hub"), "near-possible")
    # few pairs are left after the first round, so only their sets are moved
    ids = near.select(F.explode(F.array("id", "hub")).alias("id"))
    needed = mark_possible(sets.select("id", "shingles"), F.col("id"), ids).where("possible")
    return map_batches(near.join(needed, "id").join(_as_hubs(needed, "shingles"), "hub")
                       .select("id", "hub", "shingles", "hub_shingles"), make, "id long, hub long")


def _merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``id``, ``component``), where each component got the smallest name within two links from it."""
    ends = (links.join(labels, "id").select("hub", F.col("component").alias("u"))
            .join(labels.withColumnRenamed("id", "hub"), "hub").select("u", F.col("component").alias("v"))
            .where("u <> v"))
    ends = ends.unionByName(ends.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = ends.groupBy("u").agg(F.min("v").alias("v")).select(F.col("u").alias("v"), F.least("u", "v").alias("least"))
    names = ends.join(least, "v").groupBy(F.col("u").alias("component")).agg(F.min("least").alias("least"))
    return stored(labels.join(names, "component", "left")
                  .select("id", F.coalesce("least", "component").alias("component")), "near-labels")


def _undecided(members: DataFrame, key: str) -> DataFrame:
    """The members of keys that documents of several components share."""
    spans = (members.groupBy(key).agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select(key))
    return members.join(spans, key, "left_semi")


def _pairs(members: DataFrame, places: list[Column]) -> DataFrame:
    """One member ``id`` of each component in a table with the table's ``hub``, the first by each of ``places``."""
    ones = members.groupBy("key", "component").agg(
        *(F.max(F.struct(place.alias("place"), "id")).alias(f"one{k}") for k, place in enumerate(places)))
    hubs = ones.groupBy("key").agg(*(F.max(f"one{k}").alias(f"hub{k}") for k in range(len(places))))
    return (ones.join(hubs, "key")
            .select(F.inline(F.array(*(F.struct(F.col(f"one{k}.id").alias("id"), F.col(f"hub{k}.id").alias("hub"))
                                       for k in range(len(places))))))
            .where("id <> hub"))


def _untried_pairs(members: DataFrame, sets: DataFrame, tried: DataFrame, percent: int) -> DataFrame:
    """All pairs ``id``, ``hub`` that share a table but no component, were not compared, and may be near copies.

    In each table, only members outside one of its components look for others. That is mostly
    the largest, so a few odd documents don't make a large group meet itself.
    """
    spans = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_tables = stored(members.join(spans.select("key", "low"), "key"), "near-open")
    signed = open_tables.join(sets.select("id", "n", "parity"), "id")
    others = signed.select("key", F.col("id").alias("hub"), *(F.col(c).alias(f"hub_{c}") for c in ("component", "n", "parity")))
    return (signed.where("component <> low").join(others, "key").where(F.expr("component <> hub_component") & may_be_near(percent))
            .select(F.least("id", "hub").alias("id"), F.greatest("id", "hub").alias("hub")).distinct()
            .join(tried, ["id", "hub"], "left_anti"))


def _link_tables(docs: DataFrame, sets: DataFrame, labels: DataFrame, n_halves: int, words: int,
                 percent: int) -> DataFrame:
    """The links ``id``, ``hub`` between ``labels`` that the tables of the first ``n_halves`` half keys show.

    Rounds follow as long as they link many documents. With all half keys, every pair is then compared that a table
    still shows between components; what fewer of them miss, they find again.
    """
    halves = sets.select("id", F.explode(F.slice("a", 1, n_halves)).alias("half")).join(labels, "id")
    members = (_undecided(halves, "half").join(sets.select("id", "b"), "id")
               .select("id", "component", "half", F.explode("b").alias("other"))
               .select("id", "component", F.xxhash64("half", "other").alias("key"))
               .transform(_undecided, "key").select("key", "id"))
    members = stored(members, "near-tables")
    # the original of many edited copies is more like them than they are like each other, so it shares most keys
    shared = members.join(members.groupBy("key").agg(F.count(F.lit(1)).alias("n")), "key")
    weights = stored(shared.groupBy("id").agg(F.sum("n").alias("weight")), "near-weights")
    shingles = stored(full_sets(docs, weights.select("id"), words), "near-sets")
    known = labels = stored(labels.join(weights.select("id"), "id", "left_semi"), "near-labels")

    # at first each document only with the hub that shares most keys
    most = (_pairs(members.join(weights.join(labels, "id"), "id"), [F.col("weight")])
            .groupBy("id", "hub").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("id").agg(F.max(F.struct("n", "hub")).alias("most")).select("id", "most.hub"))
    tried = stored(most.select(F.least("id", "hub").alias("id"), F.greatest("id", "hub").alias("hub")).distinct(),
                   "near-pairs")
    links = now = stored(confirmed(tried, shingles, percent), "near-links")
    turn, n_docs = 1, known.count()
    while n_docs and now.count() * WORTHWHILE >= n_docs:
        labels = _merge(labels, now)
        places = [F.xxhash64("id", F.lit(n_halves), F.lit(turn * HUBS + k)) for k in range(HUBS)]
        pairs = (_pairs(members.join(labels, "id"), places)
                 .select(F.least("id", "hub").alias("id"), F.greatest("id", "hub").alias("hub")).distinct()
                 .join(tried, ["id", "hub"], "left_anti"))
        pairs = stored(pairs, "near-pairs")
        now = stored(confirmed(pairs, shingles, percent), "near-links")
        links, tried = links.unionByName(now), tried.unionByName(pairs)
        turn += 1
    if n_halves < HALVES:
        return links
    # no hub was like what is left, but its documents may be like each other
    ways = known.select("id", F.col("component").alias("hub")).unionByName(links)
    roots = components(ways).withColumnRenamed("node", "id")
    labels = known.select("id").join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("component"))
    rest = stored(_untried_pairs(members.join(labels, "id"), shingles, tried, percent), "near-pairs")
    return links.unionByName(stored(confirmed(rest, shingles, percent), "near-links"))


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Every row of ``docs`` with ``row``, ``n_shingles``, ``component_id``, and ``keep_row``, the row of its group that stays."""
    found = stored(sketches(docs, words), "near-sketches")
    repeated = stored(surplus_rows(found.select("doc_id", "row", F.col("row").alias("keep_row"))), "near-repeated")
    if not repeated.isEmpty():
        docs = without_rows(docs, repeated)
    order = F.col("doc_id").isNull().alias("missing"), "doc_id"  # a row with an id goes first
    sets = stored(found.groupBy("set_key").agg(F.min(F.struct(*order, "row", "n_shingles", "a", "b")).alias("s"))
                  .select("set_key", F.col("s.row").alias("id"), "s.doc_id", "s.n_shingles", "s.a", "s.b"),
                  "near-distinct")
    labels, links = sets.select("id", F.col("id").alias("component")), None
    for n_halves in (EARLY, HALVES):
        more = _link_tables(docs, sets, labels, n_halves, words, percent)
        links = more if links is None else links.unionByName(more)
        roots = components(links).withColumnRenamed("node", "id")
        labels = sets.select("id").join(roots, "id", "left").select("id", F.coalesce("root", "id").alias("component"))
    members = sets.select("set_key", "id", "doc_id").join(labels, "id")
    firsts = members.groupBy("component").agg(F.min(F.struct(*order, "id")).alias("first"))
    groups = stored(members.join(firsts, "component")
                    .select("set_key", F.col("first.doc_id").alias("component_id"), F.col("first.id").alias("keep_row")),
                    "near-groups")
    return found.join(groups, "set_key").select("doc_id", "row", "n_shingles", "component_id", "keep_row")


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Every row of ``docs`` with ``n_shingles`` and ``component_id``.

    Two documents are linked if the sets of their runs of ``words`` words have at
    least ``percent`` of their union in common. ``component_id`` is the smallest
    ``doc_id`` that is reachable over links, or the own one. A text of fewer
    words is one run; null, empty and blank texts have no runs and no links. Rows
    that repeat a ``doc_id`` or have none are linked by their own texts.
    """
    return _grouped(docs, words, percent).select("doc_id", "n_shingles", "component_id")


def near_copy_digest(docs: DataFrame, words: int = 2, percent: int = 80) -> DataFrame:
    """:func:`near_copies` and whether the row stays as its component's smallest document.

    Rows that are equal in ``doc_id`` and text are marked alike.
    """
    return _grouped(docs, words, percent).select(
        "doc_id", "n_shingles", "component_id", (F.col("row") == F.col("keep_row")).alias("kept"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with exactly one row of each group of near copies, all columns as they were."""
    return without_rows(docs, stored(surplus_rows(_grouped(docs, words, percent)), "dropped"))
