"""Searching names for parts equals comparing every window of every name."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from caselink.functions.similarity import partial_ratio_reference, partial_token_set_score
from caselink.operators.fuzzy import partial_token_scorer


def test_names_below_the_threshold_yield_no_row():
    # The last one is longer than the names that a block searches.
    probes = ["Norhtern Rivr", "northern Lights", "ZZZ QQQ", "Norhtern " + "Q" * 70]
    keys = ["blue star", "northern river", "green field"]
    p, c = pd.DataFrame({"pkey": probes}), pd.DataFrame({"ckey": keys, "ord": range(3)})
    best = {probe: max(partial_token_set_score(probe, key) for key in keys) for probe in probes}
    for threshold in (0.0, 70.0, 90.0):
        found = partial_token_scorer(p, c, threshold)
        assert dict(zip(found["pkey"], found["score"])) == {k: v for k, v in best.items() if v >= threshold}


@pytest.mark.parametrize("threshold", [0.0, 50.0])
def test_long_texts_are_compared_window_by_window(threshold):
    rng = random.Random(3)
    keys = ["".join(rng.choices("abcdefgh", k=size)) for size in (1, 2, 6, 9, 9, 14, 20, 33, 34, 50, 120) for _ in range(3)]
    texts = ["".join(rng.choices("cdefghxyz", k=size)) for size in (65, 66, 97, 130, 200) for _ in range(2)]
    p, c = pd.DataFrame({"pkey": texts}), pd.DataFrame({"ckey": keys, "ord": range(len(keys))})
    found = partial_token_scorer(p, c, threshold)
    expected = []
    for text in texts:
        scores = [partial_ratio_reference(text, key) for key in keys]
        if max(scores) >= threshold:
            expected.append((text, keys[scores.index(max(scores))], max(scores)))
    assert list(zip(found["pkey"], found["best_key"], found["score"])) == expected
