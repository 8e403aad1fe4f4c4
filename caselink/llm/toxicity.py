"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its lower-cased words and of the words' first four to
six letters, hashed into a fixed number of slots.  The machine learns a weight
per slot and a short vector per slot whose products score pairs of terms, such
as an insult next to a group's name, which single weights miss.

Learning uses at most ``max_rows`` labelled documents (12,000 by default),
chosen by a hash of their id.  Only slots whose share of toxic documents differs clearly from the
rest take part, which keeps chance words of a small sample out of the model.
Scoring reads whole texts and nothing but the text.

Defined results: null and empty texts get the score of a text without any
known term.  Without labelled rows every score is 0; with one label only,
scores lean to that label.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
SLOTS = 1 << 22
PREFIXES = (4, 5, 6)
MAX_ROWS = 12_000
EVIDENCE = 8.0
MEMO_ENTRIES = 300_000


def word_slots(word: str) -> list[int]:
    """Hashed terms of one word: the word itself and its longer prefixes."""
    terms = [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)]
    return [crc32(t.encode("utf-8", "replace")) % SLOTS for t in terms]


def text_slots(text: str) -> set[int]:
    """Distinct hashed terms of a whole text."""
    return {s for word in set(WORD.findall(text.lower())) for s in word_slots(word)}


@dataclass
class FactorizationMachine:
    """Weights of the known slots; any other slot contributes nothing."""

    bias: float
    slots: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @cached_property
    def _places(self) -> dict[int, int]:
        return {int(s): i for i, s in enumerate(self.slots)}

    @cached_property
    def _memo(self) -> dict[str, tuple[int, ...]]:
        return {}

    def places(self, text: str) -> list[int]:
        """Positions of the known terms that a text holds, ascending."""
        found: set[int] = set()
        for word in set(WORD.findall(text.lower())):
            known = self._memo.get(word)
            if known is None:
                known = tuple(self._places[s] for s in word_slots(word) if s in self._places)
                if len(self._memo) < MEMO_ENTRIES:
                    self._memo[word] = known
            if known:
                found.update(known)
        return sorted(found)

    def score(self, text: str) -> float:
        """Probability that a text is toxic."""
        at = self.places(text)
        vectors = self.factors[at]
        pairs = 0.5 * float((vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -30, 30))))


def _telling_slots(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Slots whose presence is tied to the label (likelihood ratio above ``EVIDENCE``)."""
    seen = {side: np.zeros(SLOTS, np.int32) for side in (0, 1)}
    for row, label in zip(rows, labels):
        seen[int(label)][row] += 1  # a row holds each slot once
    slots = np.flatnonzero(seen[0] + seen[1] > 1)
    share = (seen[0][slots] + seen[1][slots]) / len(labels)
    ratio = np.zeros(len(slots))
    for side in (0, 1):
        of, held = int((labels == side).sum()), seen[side][slots]
        for count, expected in ((held, of * share), (of - held, of * (1 - share))):
            ratio += 2 * count * np.log(np.maximum(count, 1e-12) / np.maximum(expected, 1e-12))
    return slots[ratio > EVIDENCE]


def fit(texts: list[np.ndarray], labels: np.ndarray, rank: int = 4, epochs: int = 60) -> FactorizationMachine:
    """Train on the slot sets of labelled documents with AdaGrad mini-batches."""
    labels = labels.astype(float)
    if not len(texts):
        return FactorizationMachine(-30.0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, rank)))
    slots = _telling_slots(texts, labels) if 0 < labels.sum() < len(labels) else np.zeros(0, np.int64)
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    rng = np.random.default_rng(7)
    model = FactorizationMachine(float(np.log(rate / (1 - rate))), slots, np.zeros(len(slots)), rng.normal(0, 0.01, (len(slots), rank)))
    if not len(slots):
        return model
    held = [np.searchsorted(slots, t[np.isin(t, slots)]) for t in texts]
    steps = [np.full(1, 1e-6), np.full(len(slots), 1e-6), np.full((len(slots), rank), 1e-6)]
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 256)):
            at = np.concatenate([held[i] for i in batch])
            row = np.repeat(np.arange(len(batch)), [len(held[i]) for i in batch])
            vectors = model.factors[at]
            sums, squares = np.zeros((len(batch), rank)), np.zeros((len(batch), rank))
            np.add.at(sums, row, vectors)
            np.add.at(squares, row, vectors**2)
            raw = model.bias + np.bincount(row, model.weights[at], len(batch)) + 0.5 * (sums**2 - squares).sum(axis=1)
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]
            gradient_w, gradient_v = np.zeros(len(slots)), np.zeros((len(slots), rank))
            np.add.at(gradient_w, at, error[row])
            np.add.at(gradient_v, at, error[row, None] * (sums[row] - vectors))
            gradients = [np.array([error.mean()]), gradient_w / len(batch) + 1e-5 * model.weights, gradient_v / len(batch) + 1e-4 * model.factors]
            for s, g in zip(steps, gradients):
                s += g**2
            model.bias -= float(0.1 * gradients[0][0] / np.sqrt(steps[0][0]))
            model.weights -= 0.1 * gradients[1] / np.sqrt(steps[1])
            model.factors -= 0.02 * gradients[2] / np.sqrt(steps[2])
    return model


def _hashed_terms(text: Column | str) -> Column:
    @F.arrow_udf("array<int>")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(text_slots(t or "")) for t in texts.to_pylist()], pa.list_(pa.int32()))

    return terms(text)


def learn_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_rows: int = MAX_ROWS,
) -> FactorizationMachine:
    """Fit the machine on the documents named in ``labels``, ``max_rows`` at most.

    A hash of the id decides which labels are taken when there are more; rows
    with a null id or label are left out.  Only the taken labels (an id and a
    number each) travel to the documents.
    """
    usable = labels.select(F.col(id_column), F.col(label_column).cast("int").alias("_label")).dropna()
    share = min(1.0, 0.95 * max_rows / max(usable.count(), 1))
    taken = usable.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < round(share * 1_000_000)).limit(max_rows)
    found = documents.select(id_column, text_column).join(F.broadcast(taken), id_column).limit(max_rows)
    table = found.select(_hashed_terms(F.col(text_column)).alias("terms"), "_label").toArrow()
    terms = [t.values.to_numpy() for t in table["terms"]]
    return fit(terms, table["_label"].to_numpy())


def toxicity_score(text: Column | str, model: FactorizationMachine) -> Column:
    """Score of a text column between 0 and 1, higher for likelier toxic texts."""
    plain = (model.bias, model.slots, model.weights, model.factors)
    worker: list[FactorizationMachine] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not worker:
            worker.append(FactorizationMachine(*plain))
        return pa.array([worker[0].score(t or "") for t in texts.to_pylist()], pa.float64())

    return score(text)
