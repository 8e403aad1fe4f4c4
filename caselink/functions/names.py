"""Search among many short strings for those most similar to a given one.

Similarity is ``200 * LCS / (la + lb)``, so it falls with the number of
characters inserted and deleted between two strings.  That number is at least
the difference of their character counts, which two machine words per string
hold as single bits.  Long strings fill those bits, so they are told apart by
their full character counts.  Only strings that can still win are
compared character by character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from caselink.functions.similarity import WORD, lcs_rows

CLASSES = 32
COUNTED = 128
FEW_ROWS = 256
FIRST_VISIT, FEW_VISITS = 64, 16
#: A first find below this score is worth a second look.
FAIR = 80.0
#: Names asked for together, and pairs of names compared together.
TOGETHER, PAIRS = 64, 1 << 15


class NameBlock:
    """Strings kept by length, with their character counts as bits.

    Positions in results are those of ``strings``; among equally similar ones the first wins.
    """

    def __init__(self, strings: list[str]):
        lengths = np.array([len(s) for s in strings], dtype=np.int64)
        self.order = np.argsort(lengths, kind="stable")
        self.strings = [strings[i] for i in self.order]
        self.lengths = lengths[self.order]
        self.starts = np.cumsum(self.lengths) - self.lengths
        points = _code_points("".join(self.strings))
        known = np.zeros(int(points.max(initial=0)) + 1, dtype=bool)
        known[points] = True
        # Number 0 stands for characters that no string has.
        self.numbers = np.where(known, np.cumsum(known), 0)
        self.codes = self.numbers[points].astype(np.int32)
        self.bits = count_bits(points, self.lengths)
        self.sizes, first = np.unique(self.lengths, return_index=True)
        self.borders = np.append(first, len(strings))
        self.buffers = [np.empty(len(strings), dtype=t) for t in (np.uint64, np.uint8)]
        self.marks = np.empty(len(strings), dtype=bool)

    def _places(self, probe: str) -> np.ndarray:
        """For each character number a bit for every place of the probe that holds this character."""
        masks: dict[int, int] = {}
        for place, char in enumerate(probe):
            point = ord(char)
            number = int(self.numbers[point]) if point < len(self.numbers) else 0
            masks[number] = masks.get(number, 0) | 1 << place
        masks.pop(0, None)
        table = np.zeros(int(self.numbers[-1]) + 1, dtype=np.uint64)
        table[list(masks)] = np.array(list(masks.values()), dtype=np.uint64)
        return table

    def _lcs(self, probe: str, rows: np.ndarray) -> np.ndarray:
        """Longest common subsequence with the strings at ascending ``rows``."""
        if len(probe) > WORD and len(rows) <= FEW_ROWS:
            return long_lcs(probe, [self.strings[i] for i in rows])
        if len(probe) > WORD:
            zeros = np.zeros(len(rows), dtype=np.int64)
            return lcs_rows([probe], zeros, [self.strings[i] for i in rows], np.arange(len(rows)), zeros, self.lengths[rows])
        full = np.uint64((1 << len(probe)) - 1)
        v = np.full(len(rows), full)
        self._match(v, rows, self._places(probe), np.broadcast_to(0, len(rows)))
        return len(probe) - np.bitwise_count(v & full).astype(np.int64)

    def _match(self, v: np.ndarray, rows: np.ndarray, places: np.ndarray, tables: np.ndarray) -> None:
        """Clear a bit of ``v`` for each character that a probe shares in order with the string at its row.

        Strings come by ascending length; ``tables`` says where in ``places`` the characters of each probe begin.
        """
        at, lengths = self.starts[rows], self.lengths[rows]
        ended = np.searchsorted(lengths, np.arange(int(lengths[-1]) if len(rows) else 0), side="right")
        for place, first in enumerate(ended.tolist()):
            rest = v[first:]
            met = rest & places[self.codes[at[first:] + place] + tables[first:]]
            v[first:] = (rest + met) | (rest ^ met)

    def _all_places(self, probes: list[str], sizes: np.ndarray) -> np.ndarray:
        """``_places`` of each short probe, one after another."""
        points = _code_points("".join(probes))
        numbers = np.where(points < len(self.numbers), self.numbers[np.minimum(points, len(self.numbers) - 1)], 0)
        place = np.arange(len(points)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        tables = np.zeros((len(probes), int(self.numbers[-1]) + 1), dtype=np.uint64)
        np.bitwise_or.at(tables, (np.repeat(np.arange(len(probes)), sizes), numbers), np.uint64(1) << place.astype(np.uint64))
        tables[:, 0] = 0
        return tables.ravel()

    def _lcs_of_pairs(self, places: np.ndarray, sizes: np.ndarray, asked: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Longest common subsequence of the short probe ``asked[i]`` and the string at ``rows[i]``."""
        full = np.array([(1 << size) - 1 for size in sizes.tolist()], dtype=np.uint64)
        lcs = np.empty(len(rows), dtype=np.int64)
        by_length = np.argsort(rows, kind="stable")
        for low in range(0, len(rows), PAIRS):
            pairs = by_length[low : low + PAIRS]
            own = full[asked[pairs]]
            v = own.copy()
            self._match(v, rows[pairs], places, asked[pairs] * (len(places) // len(sizes)))
            lcs[pairs] = np.bitwise_count(own & ~v)
        return lcs

    @cached_property
    def _counted(self) -> tuple[int, np.ndarray]:
        """The first row that is long enough to fill its bits, and the full character counts of all rows from there."""
        first = int(np.searchsorted(self.lengths, WORD // 2))
        return first, np.array([char_counts(s) for s in self.strings[first:]], dtype=np.uint8).reshape(-1, COUNTED)

    def _least_by_counts(self, probe: str, rows: np.ndarray) -> np.ndarray:
        """Edits that ascending ``rows`` need at least, by all their characters."""
        first, counts = self._counted
        least = np.zeros(len(rows), dtype=np.int64)
        own = char_counts(probe)
        for low in range(int(np.searchsorted(rows, first)), len(rows), 4096):
            theirs = counts[rows[low : low + 4096] - first]
            least[low : low + 4096] = (np.maximum(theirs, own) - np.minimum(theirs, own)).sum(axis=1, dtype=np.int64)
        return least

    def _reach(self, size: int, allowed: np.ndarray, first: int = 0, last: int | None = None) -> tuple[int, int]:
        """The lengths from ``first`` to ``last`` (exclusive) that differ from ``size`` by no more than the allowed edits."""
        fits = np.flatnonzero(np.abs(self.sizes[first:last] - size) <= allowed[first:last])
        return (first + int(fits[0]), first + int(fits[-1]) + 1) if len(fits) else (first, first)

    @cached_property
    def _neighbours(self) -> np.ndarray:
        return neighbour_bits(self.strings)

    def _likely(self, bits: np.ndarray, neighbours: np.uint64, low: int, high: int) -> np.ndarray:
        """A few of the rows ``low`` to ``high`` that have most characters and neighbouring characters in common with a probe."""
        differing, unlike = (buffer[low:high] for buffer in self.buffers)
        np.bitwise_count(np.bitwise_xor(self._neighbours[low:high], neighbours, out=differing), out=unlike)
        rows = np.flatnonzero(np.less_equal(unlike, unlike.min() + 3, out=self.marks[: high - low]))
        unlike, rows = unlike[rows], low + rows
        for own, known in zip(bits, self.bits):
            unlike += np.bitwise_count(known[rows] ^ own)
        return rows[np.argpartition(unlike, FEW_VISITS)[:FEW_VISITS]] if len(rows) > FEW_VISITS else rows

    def _least_edits(self, bits: np.ndarray, low: int, high: int) -> np.ndarray:
        """Edits that the rows ``low`` to ``high`` need at least, by their first word; valid until the next call."""
        differing, least = (buffer[low:high] for buffer in self.buffers)
        return np.bitwise_count(np.bitwise_xor(self.bits[0, low:high], bits[0], out=differing), out=least)

    def _within(self, least: np.ndarray, allowed: np.ndarray, first: int, last: int) -> np.ndarray:
        """Which of the rows of the lengths ``first`` to ``last`` need no more than the allowed edits."""
        near = self.marks[: len(least)]
        borders = (self.borders[first : last + 1] - self.borders[first]).tolist()
        for low, high, limit in zip(borders, borders[1:], np.minimum(allowed[first:last], 255).astype(np.uint8)):
            np.less_equal(least[low:high], limit, out=near[low:high])
        return np.flatnonzero(near)

    def _maybe_alike(self, probe: str, bits: np.ndarray, threshold: float, shortest: int = 0) -> np.ndarray:
        """Rows of the strings that their characters allow to reach the threshold."""
        allowed = _allowed(self.sizes + len(probe), threshold)
        first, last = self._reach(len(probe), allowed, int(np.searchsorted(self.sizes, shortest)))
        low, high = self.borders[first], self.borders[last]
        least = self._least_edits(bits, low, high)
        rows = self._within(least, allowed, first, last)
        least, rows = least[rows] + np.bitwise_count(self.bits[1, low + rows] ^ bits[1]), low + rows
        rows = rows[least <= _allowed(self.lengths[rows] + len(probe), threshold)]
        if len(probe) > WORD and len(rows):
            rows = rows[self._least_by_counts(probe, rows) <= _allowed(self.lengths[rows] + len(probe), threshold)]
        return rows

    def alike(self, probe: str, bits: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of all strings that reach the threshold."""
        rows = self._maybe_alike(probe, bits, threshold)
        scores = _score(self._lcs(probe, rows), self.lengths[rows] + len(probe))
        near = scores >= threshold
        return self.order[rows[near]], scores[near]

    def no_shorter_alike(self, probes: list[str], bits: np.ndarray, threshold: float) -> Iterator[np.ndarray]:
        """For each probe the positions of the strings of its length or more that reach the threshold."""
        waiting: list[np.ndarray] = []
        start = pairs = 0
        for i, probe in enumerate(probes):
            waiting.append(self._maybe_alike(probe, bits[:, i], threshold, len(probe)))
            pairs += len(waiting[-1])
            if len(waiting) < TOGETHER and pairs < PAIRS and i + 1 < len(probes):
                continue
            asked = probes[start : i + 1]
            short = [j for j, p in enumerate(asked) if len(p) <= WORD]
            common = {j: self._lcs(p, waiting[j]) for j, p in enumerate(asked) if len(p) > WORD}
            if short:
                sizes, counts = np.array([len(asked[j]) for j in short]), [len(waiting[j]) for j in short]
                lcs = self._lcs_of_pairs(self._all_places([asked[j] for j in short], sizes), sizes,
                                         np.repeat(np.arange(len(short)), counts), np.concatenate([waiting[j] for j in short]))
                common |= zip(short, np.split(lcs, np.cumsum(counts)[:-1]))
            for j, rows in enumerate(waiting):
                yield self.order[rows[_score(common[j], self.lengths[rows] + len(asked[j])) >= threshold]]
            waiting, start, pairs = [], i + 1, 0

    def best(self, probe: str, bits: np.ndarray, threshold: float = 0.0) -> tuple[int, float]:
        """Position and score of the most similar string, or -1 if none reaches the threshold."""
        size = len(probe)
        totals = self.sizes + size
        allowed = _allowed(totals, threshold)
        position, score, edits, total = -1, 0.0, 1, 1

        def visit(rows: np.ndarray) -> None:
            nonlocal position, score, edits, total, allowed
            sums = self.lengths[rows] + size
            lcs = self._lcs(probe, rows)
            scores = _score(lcs, sums)
            top = np.flatnonzero(scores == scores.max())
            i = top[self.order[rows[top]].argmin()]
            found, reached = int(self.order[rows[i]]), float(scores[i])
            if reached >= threshold and (position < 0 or (-reached, found) < (-score, position)):
                position, score, edits, total = found, reached, int(sums[i] - 2 * lcs[i]), max(int(sums[i]), 1)
                allowed = np.minimum(allowed, edits * totals // total)

        # Strings of about the same length first: a good one rules out most others.
        middle = np.searchsorted(self.sizes, [size - 2, size + 3]).tolist()
        for first, last in ((middle[0], middle[1]), (0, middle[0]), (middle[1], len(self.sizes))):
            first, last = self._reach(size, allowed, first, last)
            if first == last:
                continue
            low, high = self.borders[first], self.borders[last]
            least = self._least_edits(bits, low, high)
            if position < 0 and size <= WORD:
                visit(low + np.flatnonzero(least == least.min())[:FIRST_VISIT])
            rows = self._within(least, allowed, first, last)
            least, rows = least[rows].astype(np.int64) + np.bitwise_count(self.bits[1, low + rows] ^ bits[1]), low + rows
            many = FIRST_VISIT
            if size > WORD and len(rows):
                # Comparing long strings is slow: the most promising ones go first, and few of them.
                least, many = np.maximum(least, self._least_by_counts(probe, rows)), 4
                live = least <= _allowed(self.lengths[rows] + size, threshold)
                rows, least = rows[live], least[live]
            while len(rows):
                sums = self.lengths[rows] + size
                if position >= 0:
                    spare = edits * sums - least * total
                    live = (spare > 0) | ((spare == 0) & (self.order[rows] < position))
                    rows, least, sums = rows[live], least[live], sums[live]
                chosen = np.ones(len(rows), dtype=bool)
                if len(rows) > 2 * many:
                    chosen[np.argpartition(least / sums, many)[many:]] = False
                if len(rows):
                    visit(rows[chosen])
                rows, least = rows[~chosen], least[~chosen]
                many *= 8
        return position, score

    def best_of(self, probes: list[str], bits: np.ndarray, threshold: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """``best`` of many probes, given their ``bits_of``; short ones are compared together."""
        positions, scores = np.full(len(probes), -1, dtype=np.int64), np.zeros(len(probes))
        short = [i for i, p in enumerate(probes) if len(p) <= WORD]
        for low in range(0, len(short), TOGETHER):
            part = short[low : low + TOGETHER]
            positions[part], scores[part] = self._best_together([probes[i] for i in part], bits[:, part], threshold)
        for i, probe in enumerate(probes):
            if len(probe) > WORD:
                positions[i], scores[i] = self.best(probe, bits[:, i], threshold)
        return positions, scores

    def _best_together(self, probes: list[str], bits: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        positions, scores = np.full(len(probes), -1, dtype=np.int64), np.zeros(len(probes))
        edits, totals = np.ones(len(probes), dtype=np.int64), np.ones(len(probes), dtype=np.int64)
        sizes = np.array([len(p) for p in probes])
        places, neighbours = self._all_places(probes, sizes), neighbour_bits(probes)

        def visit(chosen: dict[int, np.ndarray]) -> None:
            asked, rows = np.repeat(list(chosen), [len(r) for r in chosen.values()]), np.concatenate(list(chosen.values()))
            sums = self.lengths[rows] + sizes[asked]
            lcs = self._lcs_of_pairs(places, sizes, asked, rows)
            reached, found = _score(lcs, sums), self.order[rows]
            ranked = np.lexsort((found, -reached, asked))
            top = ranked[np.unique(asked[ranked], return_index=True)[1]]
            own = asked[top]
            nearer = (positions[own] < 0) | (reached[top] > scores[own]) | ((reached[top] == scores[own]) & (found[top] < positions[own]))
            top = top[nearer & (reached[top] >= threshold)]
            own = asked[top]
            positions[own], scores[own] = found[top], reached[top]
            edits[own], totals[own] = sums[top] - 2 * lcs[top], np.maximum(sums[top], 1)

        # A good string rules out most others: it is looked for among those of about the same length, then among all.
        # A high threshold does so by itself.
        for reach in (2, WORD) if threshold < FAIR else ():
            chosen = {}
            for i in np.flatnonzero(scores < FAIR).tolist():
                low, high = self.borders[np.searchsorted(self.sizes, [sizes[i] - reach, sizes[i] + reach + 1])]
                if low < high:
                    chosen[i] = self._likely(bits[:, i], neighbours[i], low, high)
            if chosen:
                visit(chosen)
        rest = {}
        for i, size in enumerate(sizes.tolist()):
            allowed = _allowed(self.sizes + size, threshold)
            if positions[i] >= 0:
                allowed = np.minimum(allowed, edits[i] * (self.sizes + size) // totals[i])
            first, last = self._reach(size, allowed)
            low = self.borders[first]
            least = self._least_edits(bits[:, i], low, self.borders[last])
            rows = self._within(least, allowed, first, last)
            least, rows = least[rows], low + rows
            least += np.bitwise_count(self.bits[1, rows] ^ bits[1, i])
            limits = np.repeat(np.minimum(allowed, 255).astype(np.uint8), np.diff(np.searchsorted(rows, self.borders)))
            live = least <= limits
            rest[i] = rows[live].astype(np.int32), least[live]
        many = FIRST_VISIT
        while rest:
            chosen, left, pairs = {}, {}, 0
            for i, (rows, least) in rest.items():
                sums = self.lengths[rows] + sizes[i]
                if positions[i] >= 0:
                    spare = edits[i] * sums - least * totals[i]
                    live = (spare > 0) | ((spare == 0) & (self.order[rows] < positions[i]))
                    rows, least, sums = rows[live], least[live], sums[live]
                if len(rows) > 2 * many:
                    first = np.zeros(len(rows), dtype=bool)
                    first[np.argpartition(least / sums, many)[:many]] = True
                    left[i] = rows[~first], least[~first]
                    rows = rows[first]
                if len(rows):
                    chosen[i] = rows
                    pairs += len(rows)
                if pairs > PAIRS:
                    visit(chosen)
                    chosen, pairs = {}, 0
            if chosen:
                visit(chosen)
            rest, many = left, many * 8
        return positions, scores


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def count_bits(points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Two words per string with a bit for the first, second, third and fourth character of each class.

    Inserting or deleting one character changes one bit at most.
    """
    bits = np.zeros((2, len(lengths)), dtype=np.uint64)
    ends = np.cumsum(lengths)
    shifts = np.arange(CLASSES, dtype=np.uint64)
    for low in range(0, len(lengths), 1 << 14):
        part = lengths[low : low + (1 << 14)]
        own = points[ends[low] - lengths[low] : ends[low + len(part) - 1]]
        cells = np.repeat(np.arange(len(part)), part) * CLASSES + own % CLASSES
        counts = np.bincount(cells, minlength=len(part) * CLASSES).reshape(-1, CLASSES)
        for n in range(4):
            marks = ((counts > n).astype(np.uint64) << shifts).sum(axis=1, dtype=np.uint64)
            bits[n // 2, low : low + len(part)] |= marks << np.uint64(CLASSES * (n % 2))
    return bits


def bits_of(strings: list[str]) -> np.ndarray:
    """``count_bits`` of a list of strings."""
    return count_bits(_code_points("".join(strings)), np.array([len(s) for s in strings], dtype=np.int64))


def neighbour_bits(strings: list[str]) -> np.ndarray:
    """A word per string with a bit for the class of each two neighbouring characters."""
    bits = np.zeros(len(strings), dtype=np.uint64)
    for low in range(0, len(strings), 1 << 14):
        part = strings[low : low + (1 << 14)]
        points = _code_points("".join(part))
        owners = np.repeat(np.arange(low, low + len(part)), [len(s) for s in part])
        inside = owners[1:] == owners[:-1]
        classes = (points[:-1] * 37 + points[1:] * 11)[inside] % WORD
        np.bitwise_or.at(bits, owners[1:][inside], np.uint64(1) << classes.astype(np.uint64))
    return bits


def char_counts(text: str) -> np.ndarray:
    """How often the characters of each class occur, up to 255."""
    return np.minimum(np.bincount(_code_points(text) % COUNTED, minlength=COUNTED), 255).astype(np.uint8)


def long_lcs(probe: str, strings: list[str]) -> np.ndarray:
    """Longest common subsequence of a long string with a few others, one bit of a number per character."""
    places: dict[str, int] = {}
    for place, char in enumerate(probe):
        places[char] = places.get(char, 0) | 1 << place
    full = (1 << len(probe)) - 1
    found = []
    for string in strings:
        v = full
        for char in string:
            if met := v & places.get(char, 0):
                v = (v + met | v - met) & full
        found.append(len(probe) - v.bit_count())
    return np.array(found, dtype=np.int64)


def _allowed(totals: np.ndarray, threshold: float) -> np.ndarray:
    """Most edits between two strings of these lengths together that can still reach the threshold."""
    return np.floor((100 - threshold) * totals / 100 + 1e-6).astype(np.int64)


def _score(lcs: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.where(totals == 0, 100.0, 200.0 * lcs / np.maximum(totals, 1))
