"""Toxic documents, and the sentences that make them so, learned from document labels only.

A sentence's score is logistic in its words and their beginnings, which catch
inflected forms. A document is toxic if at least
one sentence is (noisy-or): ``1 - prod(1 - sentence score)``. The weights of the
words are trained through this formula from the labels of whole documents
(multiple-instance learning), so that they also locate the sentences.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.tables import map_batches
from clicklens.llm.tokenize import Remembered, once

#: Labelled rows that the model is fitted on; all rows are scored.
TRAINING_ROWS = 12_000
#: Documents that must have a word or beginning before it gets a weight.
LEAST_DOCUMENTS = 4
#: Characters of the beginnings.
BEGINNINGS = (4, 5)
#: Gradient steps, their size, and the documents' worth of evidence that a weight must outdo.
STEPS, RATE, EVIDENCE = 300, 0.15, 1.5
#: Features that a gradient step handles at once.
AT_ONCE = 1 << 20
#: Score from which a document or a sentence is toxic.
THRESHOLD = 0.3
#: The bias of a model without examples.
NEVER = -30.0

WORD_OR_END = re.compile(r"\w+|[.!?\n]")
ENDS = (".", "!", "?", "\n")
NEXT = b"\xff\xff\xff\xff"
SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")


def features(word: str) -> list[str]:
    """The word, and its beginnings if it is longer, marked by a hyphen."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)]


def feature_hash(feature: str) -> int:
    """The number of a feature: 32 bits, so that examples stay small."""
    return xxhash.xxh3_64_intdigest(feature) & 0xFFFFFFFF


class SentenceModel:
    """Weights of words and beginnings, by their numbers, and a bias, shared by all sentences."""

    def __init__(self, weights: dict[int, float], bias: float):
        self.weights, self.bias = weights, bias
        self._terms = Remembered(self._term)

    def __reduce__(self):
        return SentenceModel, (self.weights, self.bias)

    def _term(self, word: str) -> float:
        return np.inf if word in ENDS else sum(self.weights.get(feature_hash(f), 0.0) for f in features(word))

    def score(self, text: str) -> float:
        """The probability that a sentence of ``text`` is toxic; 0 for a text without words."""
        terms = np.array(list(map(self._terms.__getitem__, WORD_OR_END.findall(text.lower()))), float)
        end = np.isinf(terms)
        if end.all():
            return 0.0
        words = np.append(0, np.cumsum(~end))
        sums = np.append(0.0, np.cumsum(np.where(end, 0.0, terms)))
        cuts = np.concatenate([[0], np.flatnonzero(end) + 1, [len(terms)]])
        logits = (np.diff(sums[cuts]) + self.bias)[np.diff(words[cuts]) > 0]
        return float(-np.expm1(-np.logaddexp(0, logits).sum()))

    def offending(self, text: str) -> list[str]:
        """The sentences that are toxic by themselves, or else the worst one."""
        scored = [(self.score(s), s.strip()) for s in SENTENCE.findall(text)]
        return [s for p, s in scored if p >= THRESHOLD] or [max(scored)[1]]


def example(text: str) -> bytes:
    """The feature numbers of a whole text, 32 bits each, with ``NEXT`` after every sentence."""
    known = once("toxic features", lambda: Remembered(
        lambda w: NEXT if w in ENDS else np.array([feature_hash(f) for f in features(w)], "<u4").tobytes(), 200_000))
    return b"".join(map(known.__getitem__, [*WORD_OR_END.findall(text.lower()), "."]))


def document_counts(examples: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All feature numbers in order, and how many examples have each; holds those of a few examples at once."""
    known, counts = np.zeros(0, "<u4"), np.zeros(0, np.int64)
    seen, held = [], 0
    for k, x in enumerate(examples, 1):
        seen.append(np.unique(np.frombuffer(x, "<u4")))
        held += len(seen[-1])
        if held >= AT_ONCE or k == len(examples):
            found, n = np.unique(np.concatenate(seen), return_counts=True)
            both = np.union1d(known, found)
            total = np.zeros(len(both), np.int64)
            total[np.searchsorted(both, known)] = counts
            total[np.searchsorted(both, found)] += n
            known, counts, seen, held = both, total, [], 0
    return known, counts


def fit(examples: Sequence[bytes], toxic: Sequence[int]) -> SentenceModel:
    """Train on whole documents (see :func:`example`) by gradient steps on the log loss of the noisy-or."""
    label = np.asarray(toxic, float)
    end = np.frombuffer(NEXT, "<u4")[0]
    known, n = document_counts(examples)
    known = known[(n >= LEAST_DOCUMENTS) & (known != end)]
    sentences = np.zeros(len(label), np.int64)
    slices, held, first = [], 0, 0  # of whole documents, so that a step never holds a number for each word of all
    feature, size = [], []  # of a slice: known features; how many each sentence has
    for k, x in enumerate(examples, 1):
        numbers = np.frombuffer(x, "<u4")
        ends = np.flatnonzero(numbers == end)
        ends = ends[np.diff(ends, prepend=-1) > 1]  # without sentences that have no words
        at = np.searchsorted(known, numbers)
        there = known[np.minimum(at, len(known) - 1)] == numbers if len(known) else np.zeros(len(numbers), bool)
        feature.append(at[there].astype(np.int32))
        size.append(np.diff(np.append(0, np.cumsum(there))[ends], prepend=0))
        sentences[k - 1] = len(ends)
        held += len(feature[-1])
        if held >= AT_ONCE or k == len(examples):
            slices.append((slice(first, k), np.concatenate(feature), np.concatenate(size)))
            feature, size, held, first = [], [], 0, k
    if not sentences.any():
        return SentenceModel({}, NEVER)
    rate = min(max(label.mean(), 0.001), 0.5)
    weights = np.zeros(len(known) + 1)
    weights[-1] = np.log(rate * len(label) / sentences.sum())
    penalty = np.append(np.full(len(known), EVIDENCE / len(label)), 0)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        gradient = np.zeros_like(weights)
        for documents, feature, size in slices:
            toxic = label[documents]
            document = np.repeat(np.arange(len(toxic)), sentences[documents])
            sums = np.append(0.0, np.cumsum(weights[feature]))
            logits = np.diff(sums[np.cumsum(size)], prepend=0.0) + weights[-1]
            total = np.bincount(document, np.logaddexp(0, logits), len(toxic))  # -log(1 - score of the document)
            slope = np.where(toxic > 0, -1 / np.expm1(np.clip(total, 1e-9, 500)), 1.0) / len(label)
            by_sentence = slope[document] / (1 + np.exp(-np.clip(logits, -500, 500)))
            gradient[:-1] += np.bincount(feature, np.repeat(by_sentence, size), len(known))
            gradient[-1] += by_sentence.sum()
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        pace = RATE / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
        weights = weights - pace * mean / (1 - 0.9 ** step)
        weights = np.sign(weights) * np.maximum(0, np.abs(weights) - pace * penalty)
    used = np.flatnonzero(weights[:-1])
    return SentenceModel(dict(zip(known[used].tolist(), weights[used].tolist())), float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SentenceModel:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of ``doc_id``.

    Rows without a label, ``doc_id`` or text are no examples. Without any
    example, no text is toxic. Executors turn texts into numbers, which are all that the driver gets.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def make() -> Callable:
        def apply(batch):
            yield pa.record_batch([batch.column(0), batch.column(1),
                                   pa.array([example(t.as_py()) for t in batch.column(2)], pa.binary())],
                                  ["doc_id", "toxic", "example"])
        return apply

    texts = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select(F.col("doc_id").cast("string"), F.col("toxic").cast("int"), "text"))
    examples = (map_batches(texts, make, "doc_id string, toxic int, example binary")
                .orderBy("doc_id").limit(rows).select("toxic", "example").toArrow())
    return fit([x.as_buffer() for x in examples["example"]], examples["toxic"].to_pylist())


def score_documents(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Every row of ``docs`` with ``toxicity`` (0 to 1) and ``offending``, the toxic sentences of toxic texts.

    Whole texts are scored; null and empty texts get 0. Columns of ``docs`` that have these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a weight for each word of the bounded sample
    docs = docs.drop("toxicity", "offending")
    names = docs.columns

    def make() -> Callable:
        model = sent.value

        def apply(batch):
            texts = [t or "" for t in batch.column(names.index("text")).to_pylist()]
            scores = [model.score(t) for t in texts]
            worst = [model.offending(t) if p >= THRESHOLD else [] for p, t in zip(scores, texts)]
            yield pa.record_batch([*batch.columns, pa.array(scores, pa.float64()),
                                   pa.array(worst, pa.list_(pa.string()))], [*names, "toxicity", "offending"])
        return apply

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return map_batches(docs, make, f"{kinds}toxicity double, offending array<string>")


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for testing: a quarter of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents by a model that never saw the labels of the held-out quarter.

    Null and empty texts get the score 0. Repeated rows stay, and an empty table gives an empty result.
    """
    model = train(docs, labels.where(~held_out()))
    return score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), "offending")


def drop_toxic(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``docs`` without toxic documents, all columns as they were."""
    names = docs.columns
    plain = docs.toDF(*(f"c{k}" if n != "text" else n for k, n in enumerate(names)))
    return score_documents(plain, model).where(F.col("toxicity") < THRESHOLD).drop("toxicity", "offending").toDF(*names)
