"""The vectorized similarity kernels equal plain dynamic programs."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from caselink.functions import similarity as S
from caselink.operators import fuzzy
from caselink.operators.fuzzy import _Contained

text = st.text(alphabet="abcde xyz", max_size=150)


@settings(max_examples=150, deadline=None)
@given(text, st.lists(text, min_size=1, max_size=5))
def test_candidate_block_ratio(probe, cands):
    got = S.CandidateBlock(cands).ratio(probe)
    want = [S.ratio_reference(probe, c) for c in cands]
    assert np.allclose(got, want)


@settings(max_examples=150, deadline=None)
@given(text, st.lists(text, min_size=1, max_size=4))
def test_partial_ratio_many(probe, others):
    got = S.partial_ratio_many(probe, others)
    want = [S.partial_ratio_reference(probe, o) for o in others]
    assert np.allclose(got, want)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(alphabet="abc d", min_size=1, max_size=140), min_size=1, max_size=3),
       st.text(alphabet="abc de", min_size=1, max_size=200), st.data())
def test_window_lcs(bits, seq, data):
    n = data.draw(st.integers(1, 12))
    rb = np.array(data.draw(st.lists(st.integers(0, len(bits) - 1), min_size=n, max_size=n)))
    starts = np.array(data.draw(st.lists(st.integers(0, len(seq) - 1), min_size=n, max_size=n)))
    ends = np.array([min(len(seq), s + data.draw(st.integers(0, 150))) for s in starts])
    got = S.window_lcs(bits, rb, seq, starts, ends)
    assert list(got) == [S.lcs_reference(bits[b], seq[x:y]) for b, x, y in zip(rb, starts, ends)]


def test_bitstring_long_text():
    a = "the quick brown fox " * 30
    b = "a quick brown dog jumps " * 20
    assert S.BitString(a).lcs(b) == S.lcs_reference(a, b)


def test_partial_token_set_rules():
    assert S.partial_token_set_score("", "acme") == 0.0
    assert S.partial_token_set_score("the acme", "the zeta") == 100.0
    assert S.partial_token_set_score("Acme", "acme") < 100.0  # case counts
    assert S.partial_token_set_score("acm", "acme corp") == 100.0  # containment
    assert S.partial_ratio("abcd", "xxabcdxx") == 100.0


def test_token_sort_string():
    assert S.token_sort_string("  b a\tc ") == "a b c"
    assert S.token_set_string("b a b") == "a b"


@settings(max_examples=150, deadline=None)
@given(text, st.lists(text, min_size=1, max_size=5))
def test_partial_ratio_longer(probe, others):
    others = [o for o in others if len(o) >= len(probe)] or [probe + "x"]
    got = S.partial_ratio_longer(probe, others)
    want = [S.partial_ratio_reference(probe, o) for o in others]
    assert np.allclose(got, want)


def test_contained_strings_are_found_in_order_by_either_way():
    rng = random.Random(9)
    known = ["".join(rng.choices("abc", k=rng.randint(2, 12))) for _ in range(400)]
    contained = _Contained(known)
    for size in (1, 3, 8, 20, 90):
        text = "".join(rng.choices("abcd", k=size))
        for limit in (0, 5, 60, 400):
            expected = next((i for i in range(limit) if text in known[i] or known[i] in text), limit)
            assert contained.first(text, limit) == expected


def test_texts_that_hold_a_name_inside_a_word_need_no_scoring(monkeypatch):
    def never(*_):
        raise AssertionError("scored character by character")

    monkeypatch.setattr(fuzzy, "_best_without_shared_word", never)
    text = "somewhere in the northriverside office the printer went out of order again"
    keys = pd.DataFrame({"ckey": ["blue star", "river", "north"], "ord": [0, 1, 2]})
    found = fuzzy.partial_token_scorer(pd.DataFrame({"pkey": [text]}), keys)
    assert found[["best_key", "score"]].values.tolist() == [["river", 100.0]]
