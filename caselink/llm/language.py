"""Language identification with a linear-chain conditional random field.

Each word of a text gets a label.  Its features are character n-grams, affixes
(n-grams that touch the word's border) and a lexicon of frequent words, and
learned transitions tie neighbouring labels together, so a text may switch
between languages.  Forward-backward gives every word a distribution over the
languages; the language with the largest mean share names the text.

Learning uses at most ``max_rows`` texts and ``PASSAGE_WORDS`` words of each.
Training sequences join passages of several texts, which teaches the
transitions that single-language texts lack.  Predictions read whole texts and
nothing but the text.

Defined results: null texts and texts without a letter are ``und`` with score
0, and so is every text if there was nothing to learn from.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
SLOTS = 1 << 18
SIZES = (2, 3, 4)
LEXICON_WORDS = 5_000
MAX_ROWS = 6_000
PASSAGE_WORDS = 400
SEQUENCE_WORDS = 32
BLOCK_WORDS = 40_000
BATCH_WORDS = 1_000_000
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages, feature weights and transition scores."""

    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Feature slots of each word, as (slots, owning word) pairs."""
        marked = [f"\x02{w}\x03" for w in words]
        codes = np.frombuffer("".join(marked).encode("utf-32-le", "replace"), "<u4")
        lengths = np.fromiter(map(len, marked), np.int64, len(marked))
        owner = np.repeat(np.arange(len(words)), lengths)
        left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
        found, mixed = [], np.zeros(len(codes), np.uint64)
        for n in range(1, max(SIZES) + 1):
            mixed = mixed[: len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1 :] + np.uint64(1)
            if n in SIZES:
                whole = left[: len(mixed)] >= n
                slots = (mixed[whole] * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(46)).astype(np.int64)
                found.append((slots, owner[: len(mixed)][whole]))
        known = [(SLOTS + self.lexicon[w], i) for i, w in enumerate(words) if w in self.lexicon]
        if known:
            found.append(tuple(np.array(known, np.int64).T))
        return found

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Score of every language for every word."""
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        for start in range(0, len(words), BLOCK_WORDS):
            block = words[start : start + BLOCK_WORDS]
            for slots, owner in self.features(block):
                for k in range(len(self.languages)):
                    scores[start : start + len(block), k] += np.bincount(owner, self.weights[slots, k], len(block))
        return scores

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over several texts at once.

        Returns the language shares of every word given its whole text, and
        given only the words up to it.  ``scores`` holds the words of all texts one after the other; step t
        handles the t-th word of every text that has one.
        """
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        move = np.exp(self.transitions - self.transitions.max()).astype(np.float32)
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        longest = int(lengths.max(initial=0))
        active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), side="right")
        forward, state = np.empty_like(chance), None
        for t in range(longest):
            at = starts[: active[t]] + t
            state = chance[at] if state is None else chance[at] * (state[: active[t]] @ move)
            state /= state.sum(axis=1, keepdims=True)
            forward[at] = state
        shares = forward.copy()
        state = np.ones((0, chance.shape[1]), np.float32)
        for t in reversed(range(longest)):
            at = starts[: active[t]] + t
            ending = np.ones((active[t] - len(state), chance.shape[1]), np.float32)
            state = np.concatenate([state, ending])
            shares[at] *= state
            state = (chance[at] * state) @ move.T
            state /= state.sum(axis=1, keepdims=True)
        shares /= shares.sum(axis=1, keepdims=True)
        return shares, forward

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and mean share for each text."""
        result = [(UNKNOWN, 0.0)] * len(texts)
        words = [WORD.findall(t.lower()) if any(map(str.isalpha, t)) else [] for t in texts]
        waiting = sorted((i for i, w in enumerate(words) if w), key=lambda i: len(words[i]))
        while waiting and self.languages:
            batch, size = [], 0
            while waiting and (not batch or size + len(words[waiting[-1]]) <= BATCH_WORDS):
                batch.append(waiting.pop())
                size += len(words[batch[-1]])
            place: dict[str, int] = {}
            at = np.fromiter((place.setdefault(w, len(place)) for i in batch for w in words[i]), np.int64, size)
            lengths = np.array([len(words[i]) for i in batch])
            shares, _ = self.marginals(self.word_scores(list(place))[at], lengths)
            means = np.add.reduceat(shares, np.cumsum(lengths) - lengths, axis=0, dtype=np.float64) / lengths[:, None]
            for i, mean in zip(batch, means):
                best = int(mean.argmax())
                result[i] = (self.languages[best], float(min(mean[best], 1.0)))
        return result

    def runs(self, text: str) -> list[tuple[str, int, int]]:
        """Language, start and end of each run of words that most likely share a language."""
        found = list(WORD.finditer(text)) if self.languages else []
        if not found:
            return []
        place: dict[str, int] = {}
        at = np.array([place.setdefault(m.group().lower(), len(place)) for m in found])
        shares, _ = self.marginals(self.word_scores(list(place))[at], np.array([len(at)]))
        best = shares.argmax(axis=1)
        starts = np.flatnonzero(np.append(True, best[1:] != best[:-1]))
        ends = np.append(starts[1:], len(best)) - 1
        return [(self.languages[best[a]], found[a].start(), found[b].end()) for a, b in zip(starts, ends)]


def fit(passages: list[list[str]], languages: list[str], epochs: int = 4) -> LanguageModel:
    """Train on passages of words with one language each, by AdaGrad on the likelihood."""
    names = sorted(set(languages))
    frequent = Counter(w for p in passages for w in set(p)).most_common(LEXICON_WORDS)
    lexicon = {w: i for i, (w, n) in enumerate(frequent) if n > 2}
    count = len(names)
    model = LanguageModel(names, lexicon, np.zeros((SLOTS + LEXICON_WORDS, count)), np.zeros((count, count)))
    rng = np.random.default_rng(11)
    label = {name: i for i, name in enumerate(names)}
    steps = np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)
    for _ in range(epochs):
        words: list[str] = []
        gold: list[int] = []
        for i in rng.permutation(len(passages)):  # stretches of different texts alternate
            start = int(rng.integers(max(1, len(passages[i]) - 8)))
            stretch = passages[i][start : start + int(rng.integers(4, 2 * SEQUENCE_WORDS))]
            words += stretch
            gold += [label[languages[i]]] * len(stretch)
        for start in range(0, len(words), 128 * SEQUENCE_WORDS):
            part = words[start : start + 128 * SEQUENCE_WORDS]
            _learn(model, part, np.array(gold[start : start + len(part)]), steps)
    return model


def _learn(model: LanguageModel, words: list[str], gold: np.ndarray, steps: tuple[np.ndarray, np.ndarray]) -> None:
    """One gradient step on a run of words cut into equal sequences."""
    lengths = np.full(-(-len(words) // SEQUENCE_WORDS), SEQUENCE_WORDS)
    lengths[-1] = len(words) - SEQUENCE_WORDS * (len(lengths) - 1)
    scores = model.word_scores(words)
    shares, forward = model.marginals(scores, lengths)
    error = shares.astype(np.float64)
    error[np.arange(len(gold)), gold] -= 1
    gradient = np.zeros_like(model.weights)
    for slots, owner in model.features(words):
        for k in range(len(model.languages)):
            gradient[:, k] += np.bincount(slots, error[owner, k], len(gradient))
    # Chance of each transition: the word before given its past, moved and weighted by the word after.
    inner = np.flatnonzero(np.arange(1, len(gold)) % SEQUENCE_WORDS)
    move = np.exp(model.transitions - model.transitions.max())
    after = shares[inner + 1] / np.maximum(forward[inner] @ move, 1e-30)
    expected = (forward[inner].T @ after) * move
    seen = np.zeros_like(expected)
    np.add.at(seen, (gold[inner], gold[inner + 1]), 1)
    for values, change, squares, rate in (
        (model.weights, gradient / len(lengths), steps[0], 0.2),
        (model.transitions, (expected - seen) / len(lengths), steps[1], 0.1),
    ):
        squares += change**2
        values -= rate * change / np.sqrt(squares)


def learn_languages(
    documents: DataFrame, text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id", max_rows: int = MAX_ROWS
) -> LanguageModel:
    """Fit the model on at most ``max_rows`` texts with a known language.

    A hash of the id decides which texts are taken when there are more.
    """

    @F.arrow_udf("array<string>")
    def passage(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            words = WORD.findall((text or "").lower())
            start = max(0, len(words) - PASSAGE_WORDS) // 2
            rows.append(words[start : start + PASSAGE_WORDS])
        return pa.array(rows, pa.list_(pa.string()))

    usable = documents.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    share = min(1.0, 0.95 * max_rows / max(usable.count(), 1))
    taken = usable.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < round(share * 1_000_000)).limit(max_rows)
    rows = taken.select(passage(text_column).alias("words"), F.col(language_column).alias("language")).collect()
    rows = [r for r in rows if r["words"]]
    return fit([r["words"] for r in rows], [r["language"] for r in rows]) if rows else LanguageModel([], {}, np.zeros((0, 0)), np.zeros((0, 0)))


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Struct of ``language`` and ``score`` (0 to 1) for a text column."""
    kind = pa.struct([("language", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<language:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = model.predict([t or "" for t in texts.to_pylist()])
        return pa.array([{"language": name, "score": score} for name, score in found], kind)

    return predict(text)


def language_runs(text: Column | str, model: LanguageModel) -> Column:
    """Runs of words in one language: an array of ``language``, ``start`` and ``end`` (code points, end exclusive).

    Texts without a word, and null texts, have none.
    """
    kind = pa.list_(pa.struct([("language", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<language:string,start:int,end:int>>")
    def runs(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("language", "start", "end"), r)) for r in model.runs(t or "")] for t in texts.to_pylist()], kind)

    return runs(text)
