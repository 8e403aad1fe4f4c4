"""String similarity kernels used inside Arrow-batched tasks.

All scores are built on the insert/delete similarity

    ratio(a, b) = 200 * LCS(a, b) / (len(a) + len(b))      (100 when both empty)

where LCS is the longest common subsequence in characters.  LCS lengths are
computed with the bit-parallel recurrence of Allison-Dix/Hyyro: with ``V`` set
to all ones over the bit side ``a`` and ``PM[c]`` the position mask of ``c`` in
``a``, each character of ``b`` does

    U = V & PM[c];  V = (V + U) | (V - U)

and ``LCS = len(a) - popcount(V)``.  ``CandidateBlock`` runs it for one probe
against many candidates at once with numpy (multi-word vectors for long
candidates); ``BitString`` runs it with Python integers when one side is a long
text.  The ``*_reference`` functions are plain dynamic programs kept for tests.
"""

from __future__ import annotations

import numpy as np

WORD = 64


def token_sort_string(s: str) -> str:
    """Split on white space, sort words by code point, join with one space."""
    return " ".join(sorted(s.split()))


def token_set_string(s: str) -> str:
    """Distinct words, sorted by code point, joined with one space."""
    return " ".join(sorted(set(s.split())))


class CandidateBlock:
    """Position masks of many candidate strings, for one-probe-to-many LCS."""

    def __init__(self, strings: list[str]):
        self.strings = list(strings)
        self.n = len(self.strings)
        self.lengths = np.array([len(s) for s in self.strings], dtype=np.int64)
        maxlen = int(self.lengths.max()) if self.n else 0
        self.words = max(1, -(-maxlen // WORD))
        chars = sorted({ch for s in self.strings for ch in s})
        self.index = {ch: k for k, ch in enumerate(chars)}
        pm = np.zeros((len(chars), self.n, self.words), dtype=np.uint64)
        for i, s in enumerate(self.strings):
            for pos, ch in enumerate(s):
                pm[self.index[ch], i, pos // WORD] |= np.uint64(1) << np.uint64(pos % WORD)
        self.pm = pm
        full = np.zeros((self.n, self.words), dtype=np.uint64)
        for w in range(self.words):
            bits = np.clip(self.lengths - w * WORD, 0, WORD)
            full[:, w] = np.where(
                bits >= WORD, np.uint64(0xFFFFFFFFFFFFFFFF),
                (np.uint64(1) << bits.astype(np.uint64)) - np.uint64(1),
            )
        self.full = full

    def lcs(self, probe: str) -> np.ndarray:
        """LCS length of ``probe`` against every candidate."""
        v = self.full.copy()
        for ch in probe:
            k = self.index.get(ch)
            if k is None:
                continue
            u = v & self.pm[k]
            if self.words == 1:
                v = ((v + u) | (v ^ u)) & self.full
                continue
            total = np.empty_like(v)
            carry = np.zeros(self.n, dtype=np.uint64)
            for w in range(self.words):
                t = v[:, w] + u[:, w]
                c1 = t < v[:, w]
                s = t + carry
                c2 = s < t
                total[:, w] = s
                carry = (c1 | c2).astype(np.uint64)
            v = (total | (v ^ u)) & self.full
        return self.lengths - np.bitwise_count(v).sum(axis=1).astype(np.int64)

    def ratio(self, probe: str) -> np.ndarray:
        """``ratio(probe, candidate)`` for every candidate."""
        lcs = self.lcs(probe)
        total = len(probe) + self.lengths
        with np.errstate(invalid="ignore", divide="ignore"):
            out = np.where(total == 0, 100.0, (200.0 * lcs) / np.maximum(total, 1))
        return out


class BitString:
    """One (possibly very long) string as Python-integer position masks."""

    def __init__(self, s: str):
        self.length = len(s)
        masks: dict[str, int] = {}
        if s:
            codes = np.frombuffer(s.encode("utf-32-le"), dtype=np.uint32)
            for code in np.unique(codes):
                bits = np.packbits(codes == code, bitorder="little")
                masks[chr(int(code))] = int.from_bytes(bits.tobytes(), "little")
        self.masks = masks
        self.full = (1 << self.length) - 1

    def lcs(self, other: str) -> int:
        v = self.full
        masks = self.masks
        for ch in other:
            m = masks.get(ch)
            if m:
                u = v & m
                v = (v + u) | (v ^ u)
        return self.length - (v & self.full).bit_count()

    def ratio(self, other: str) -> float:
        total = self.length + len(other)
        if total == 0:
            return 100.0
        return 200.0 * self.lcs(other) / total


def lcs_reference(a: str, b: str) -> int:
    """Plain dynamic program for the longest common subsequence length."""
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def ratio_reference(a: str, b: str) -> float:
    if not a and not b:
        return 100.0
    return 200.0 * lcs_reference(a, b) / (len(a) + len(b))


def partial_ratio(shorter: str, longer: str) -> float:
    """Best ratio of ``shorter`` against every window of ``longer``.

    Windows are every substring of the shorter string's length plus those cut
    short at either end of ``longer``.  Equal lengths are tried both ways.
    """
    if len(shorter) > len(longer):
        shorter, longer = longer, shorter
    best = _partial_one_way(shorter, longer)
    if len(shorter) == len(longer) and best < 100.0:
        best = max(best, _partial_one_way(longer, shorter))
    return best


def _windows(m: int, n: int):
    for i in range(1, m):
        yield 0, i
    for start in range(0, n - m + 1):
        yield start, start + m
    for start in range(max(n - m + 1, 1), n):
        yield start, n


def _partial_one_way(s1: str, s2: str) -> float:
    m, n = len(s1), len(s2)
    if m == 0:
        return 100.0 if n == 0 else 0.0
    bit = BitString(s1)
    best = 0.0
    chars = set(s1)
    for a, b in _windows(m, n):
        w = s2[a:b]
        # A cut-short window whose outer end misses s1 is beaten by the next
        # shorter window of the same kind, which is also tried.
        if b - a < m and ((a == 0 and w[-1] not in chars) or (a > 0 and w[0] not in chars)):
            continue
        r = bit.ratio(w)
        if r > best:
            best = r
            if best >= 100.0:
                break
    return best


def partial_ratio_reference(s1: str, s2: str) -> float:
    if len(s1) > len(s2):
        s1, s2 = s2, s1
    def one(a, b):
        m, n = len(a), len(b)
        if m == 0:
            return 100.0 if n == 0 else 0.0
        return max(ratio_reference(a, b[x:y]) for x, y in _windows(m, n))
    best = one(s1, s2)
    if len(s1) == len(s2):
        best = max(best, one(s2, s1))
    return best


def partial_token_set_score(a: str, b: str) -> float:
    """0 without words, 100 when a word is shared, else partial ratio of word sets."""
    ta, tb = set(a.split()), set(b.split())
    if not ta or not tb:
        return 0.0
    if ta & tb:
        return 100.0
    return partial_ratio(" ".join(sorted(ta)), " ".join(sorted(tb)))


def _window_rows(m: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    spans = list(_windows(m, n))
    if not spans:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    arr = np.array(spans, dtype=np.int64)
    return arr[:, 0], arr[:, 1]


ALL_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)
ROW_BATCH = 1 << 16


def lcs_rows(bit_strings: list[str], row_bit: np.ndarray, seqs: list[str], row_seq: np.ndarray,
             starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """LCS of ``bit_strings[row_bit[r]]`` with ``seqs[row_seq[r]][starts[r]:ends[r]]`` for every row.

    All rows advance together through the bit-parallel recurrence, one window
    character per step, with multi-word vectors (carries between 64-bit
    words) for bit strings longer than 64 characters.  Rows are grouped by
    word count so short strings never pay for long ones, and processed in
    batches of ``ROW_BATCH`` rows to bound memory.
    """
    out = np.zeros(len(row_bit), dtype=np.int64)
    if not len(row_bit):
        return out
    chars = sorted({ch for s in bit_strings for ch in s})
    cid = {ch: j + 1 for j, ch in enumerate(chars)}
    lens1 = np.array([len(s) for s in bit_strings], dtype=np.int64)
    words_of = np.maximum(1, -(-lens1 // WORD))
    maxlen = max(1, max(len(s) for s in seqs))
    codes = np.zeros((len(seqs), maxlen), dtype=np.int32)
    for k, s in enumerate(seqs):
        if s:
            codes[k, : len(s)] = [cid.get(ch, 0) for ch in s]
    row_words = words_of[row_bit]
    for nw in np.unique(row_words).tolist():
        group = np.nonzero(row_words == nw)[0]
        used = np.unique(row_bit[group])
        local = {int(b): i for i, b in enumerate(used.tolist())}
        pm = np.zeros((len(used), len(chars) + 1, nw), dtype=np.uint64)
        full_w = np.zeros((len(used), nw), dtype=np.uint64)
        for i, b in enumerate(used.tolist()):
            for pos, ch in enumerate(bit_strings[b]):
                pm[i, cid[ch], pos // WORD] |= np.uint64(1) << np.uint64(pos % WORD)
            for w in range(nw):
                bits = min(max(int(lens1[b]) - w * WORD, 0), WORD)
                full_w[i, w] = ALL_ONES if bits == WORD else np.uint64((1 << bits) - 1)
        lb = np.array([local[int(b)] for b in row_bit[group].tolist()], dtype=np.int64)
        for lo in range(0, len(group), ROW_BATCH):
            rows = group[lo: lo + ROW_BATCH]
            b = lb[lo: lo + ROW_BATCH]
            q = row_seq[rows]
            st = starts[rows]
            width = ends[rows] - st
            full = full_w[b]
            v = full.copy()
            for j in range(int(width.max()) if len(width) else 0):
                code = codes[q, np.minimum(st + j, maxlen - 1)]
                code = np.where(j < width, code, 0)
                u = v & pm[b, code]
                if nw == 1:
                    v = ((v + u) | (v ^ u)) & full
                    continue
                total = np.empty_like(v)
                carry = np.zeros(len(rows), dtype=np.uint64)
                for w in range(nw):
                    t = v[:, w] + u[:, w]
                    c1 = t < v[:, w]
                    s = t + carry
                    c2 = s < t
                    total[:, w] = s
                    carry = (c1 | c2).astype(np.uint64)
                v = (total | (v ^ u)) & full
            out[rows] = lens1[row_bit[rows]] - np.bitwise_count(v).sum(axis=1).astype(np.int64)
    return out


def partial_ratio_many(probe: str, others: list[str]) -> np.ndarray:
    """``partial_ratio(probe, other)`` for every other string, vectorized.

    Every window of every pair becomes one row of ``lcs_rows`` with the pair's
    shorter string as the bit side.  Cut-short windows whose outer end holds a
    character missing from the bit side are skipped: the next shorter window
    of the same kind scores at least as high and is also a row.
    """
    out = np.zeros(len(others), dtype=np.float64)
    bit_sides: list[str] = []
    seqs: list[str] = []
    rows_k, rows_start, rows_end, rows_pair = [], [], [], []
    for i, other in enumerate(others):
        pairs = [(probe, other)] if len(probe) != len(other) else [(probe, other), (other, probe)]
        for a, b in pairs:
            s1, s2 = (a, b) if len(a) <= len(b) else (b, a)
            if not s1:
                out[i] = max(out[i], 100.0 if not s2 else 0.0)
                continue
            starts, ends = _window_rows(len(s1), len(s2))
            keep = _useful_windows(s1, s2, starts, ends)
            bit_sides.append(s1)
            seqs.append(s2)
            k = len(bit_sides) - 1
            rows_k.append(np.full(int(keep.sum()), k))
            rows_start.append(starts[keep])
            rows_end.append(ends[keep])
            rows_pair.append(np.full(int(keep.sum()), i))
    if not bit_sides:
        return out
    k = np.concatenate(rows_k)
    start = np.concatenate(rows_start)
    end = np.concatenate(rows_end)
    pair = np.concatenate(rows_pair)
    lcs = lcs_rows(bit_sides, k, seqs, k, start, end)
    m_row = np.array([len(s) for s in bit_sides], dtype=np.int64)[k]
    ratio = (200.0 * lcs) / (m_row + (end - start))
    best = np.full(len(others), -1.0)
    np.maximum.at(best, pair, ratio)
    return np.maximum(out, best)


def partial_ratio_longer(probe: str, others: list[str]) -> np.ndarray:
    """``partial_ratio(probe, other)`` for strings at least as long as ``probe``.

    The probe is the bit side; the windows of every other string (cut short at
    the left, full length, cut short at the right) are generated with array
    arithmetic rather than per pair, and cut windows whose outer character is
    missing from the probe are skipped.  Equal lengths are also tried the
    other way round, as ``partial_ratio`` does.
    """
    out = np.zeros(len(others), dtype=np.float64)
    m = len(probe)
    if not others:
        return out
    if m == 0:
        return np.array([100.0 if not o else 0.0 for o in others])
    lens = np.array([len(o) for o in others], dtype=np.int64)
    per = lens + m - 1
    total = int(per.sum())
    seq = np.repeat(np.arange(len(others)), per)
    first = np.repeat(np.cumsum(per) - per, per)
    t = np.arange(total, dtype=np.int64) - first
    length = lens[seq]
    full_n = length - m + 1
    left = t < m - 1
    full = (t >= m - 1) & (t < m - 1 + full_n)
    right = ~left & ~full
    u = t - (m - 1) - full_n
    starts = np.where(left, 0, np.where(full, t - (m - 1), full_n + u))
    ends = np.where(left, t + 1, np.where(full, t - (m - 1) + m, length))
    chars = set(probe)
    maxlen = int(lens.max())
    inside = np.zeros((len(others), max(maxlen, 1)), dtype=bool)
    for j, o in enumerate(others):
        if o:
            inside[j, : len(o)] = [ch in chars for ch in o]
    outer = np.where(left, ends - 1, starts)
    keep = full | inside[seq, np.minimum(outer, maxlen - 1)]
    seq, starts, ends = seq[keep], starts[keep], ends[keep]
    bits = np.zeros(len(seq), dtype=np.int64)
    pair = seq
    bit_strings = [probe]
    # Equal lengths: also the other string as the bit side, windows over the probe.
    same = np.nonzero(lens == m)[0].tolist()
    if same:
        ws, we = _window_rows(m, m)
        extra_bits, extra_starts, extra_ends, extra_pair = [], [], [], []
        for j in same:
            k = _useful_windows(others[j], probe, ws, we)
            bit_strings.append(others[j])
            extra_bits.append(np.full(int(k.sum()), len(bit_strings) - 1))
            extra_starts.append(ws[k])
            extra_ends.append(we[k])
            extra_pair.append(np.full(int(k.sum()), j))
        bits = np.concatenate([bits, *extra_bits])
        starts = np.concatenate([starts, *extra_starts])
        ends = np.concatenate([ends, *extra_ends])
        pair = np.concatenate([pair, *extra_pair])
    if len(pair):
        seqs = list(others) + [probe]
        row_seq = np.where(bits == 0, pair, len(others))
        lcs = lcs_rows(bit_strings, bits, seqs, row_seq, starts, ends)
        ratio = (200.0 * lcs) / (m + (ends - starts))
        best = np.full(len(others), -1.0)
        np.maximum.at(best, pair, ratio)
        out = np.maximum(out, best)
    return out


def _useful_windows(s1: str, s2: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Full windows, and cut-short windows whose outer end character occurs in ``s1``."""
    m = len(s1)
    chars = set(s1)
    inside = np.array([ch in chars for ch in s2] or [False], dtype=bool)
    short = (ends - starts) < m
    at_left = starts == 0
    outer = np.where(at_left, np.maximum(ends - 1, 0), starts)
    return ~short | inside[np.minimum(outer, len(inside) - 1)]


def window_lcs(bit_strings: list[str], row_bit: np.ndarray, seq: str,
               starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """LCS of ``bit_strings[row_bit[r]]`` with ``seq[starts[r]:ends[r]]`` per row."""
    return lcs_rows(bit_strings, row_bit, [seq], np.zeros(len(row_bit), dtype=np.int64), starts, ends)


def window_spans(m: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every window of length ``m`` over ``n`` characters,
    plus the windows cut short at either end."""
    return _window_rows(m, n)
