"""Searching blocks of names equals comparing all of them."""

from __future__ import annotations

import random

import pytest

from caselink.functions.names import NameBlock, bits_of
from caselink.functions.similarity import ratio_reference
from caselink.operators.similar_names import most_similar_names, similarity_links


@pytest.mark.parametrize("threshold", [0, 40, 85])
def test_a_block_finds_what_a_full_comparison_finds(threshold):
    rng = random.Random(threshold)

    def name(size):
        return "".join(rng.choices("abcde é", k=size))

    known = [name(rng.choice([0, 1, 3, 5, 8, 9, 12, 70])) for _ in range(300)]
    asked = [name(rng.choice([0, 1, 4, 7, 9, 11, 66, 80])) for _ in range(25)] + ["xyz", known[5]]
    block, bits = NameBlock(known), bits_of(asked)
    for i, probe in enumerate(asked):
        scores = [ratio_reference(probe, k) for k in known]
        top = max(scores)
        assert block.best(probe, bits[:, i], threshold) == ((scores.index(top), top) if top >= threshold else (-1, 0.0))
        found, near = block.alike(probe, bits[:, i], threshold)
        assert dict(zip(found.tolist(), near.tolist())) == {j: s for j, s in enumerate(scores) if s >= threshold}


@pytest.mark.parametrize("threshold", [0, 40, 85])
def test_names_asked_for_together_find_what_each_finds_alone(threshold):
    rng = random.Random(threshold)

    def name(size):
        return "".join(rng.choices("abcde é", k=size))

    known = [name(rng.choice([0, 1, 3, 5, 8, 9, 12, 30, 64, 70])) for _ in range(250)]
    asked = [name(rng.choice([0, 1, 4, 7, 9, 11, 33, 64, 66])) for _ in range(40)] + ["xyz", known[5], "\U0001f600"]
    positions, found = NameBlock(known).best_of(asked, bits_of(asked), threshold)
    for probe, position, score in zip(asked, positions.tolist(), found.tolist()):
        scores = [ratio_reference(probe, k) for k in known]
        top = max(scores)
        assert (position, score) == ((scores.index(top), top) if top >= threshold else (-1, 0.0))
    longer = NameBlock(known).no_shorter_alike(asked, bits_of(asked), threshold)
    for probe, positions in zip(asked, longer, strict=True):
        assert sorted(positions.tolist()) == [j for j, k in enumerate(known) if len(k) >= len(probe) and ratio_reference(probe, k) >= threshold]


def test_few_of_many_names_are_compared_character_by_character(monkeypatch):
    rng = random.Random(8)
    parts = ["ber", "cam", "dri", "fen", "gol", "hal", "ixo", "kam", "lor", "mar", "nos", "pel", "ras", "sta", "tor", "ven"]
    known = sorted({" ".join("".join(rng.choices(parts, k=3)) for _ in range(2)) for _ in range(20_000)})
    asked = [k[:4] + "z" + k[5:] for k in known[::100]]
    compared = []
    match = NameBlock._match
    monkeypatch.setattr(NameBlock, "_match", lambda self, v, rows, *rest: compared.append(len(rows)) or match(self, v, rows, *rest))
    positions, scores = NameBlock(known).best_of(asked, bits_of(asked))
    assert scores.min() >= 200 * 18 / 38
    assert sum(compared) < 200 * len(asked)


def test_names_that_are_all_alike_give_one_link_each(spark):
    names = [(f"northern river company {n:02d}",) for n in range(60)]
    links = similarity_links(spark.createDataFrame(names, "name string"), 85)
    # Two tiles of names may each connect their own; all pairs would be 1,770.
    assert 59 <= links.count() <= 120


def test_whole_texts_are_not_compared_with_short_names(spark):
    texts = spark.createDataFrame([("acme river " * 400,), ("acme rivr",)], "pkey string")
    names = spark.createDataFrame([("acme river", 0), ("blue star", 1)], "ckey string, ord bigint")
    found = most_similar_names(texts, names, 85).collect()
    assert [(r.pkey, r.best_key) for r in found] == [("acme rivr", "acme river")]


def test_long_texts_unlike_every_name_are_not_compared_with_them(monkeypatch):
    rng = random.Random(5)
    # Made-up long names and texts of other letters.
    names = ["".join(rng.choices("abcdefgh ", k=240)) for _ in range(50)]
    texts = ["".join(rng.choices("opqrstuv ", k=230)) for _ in range(20)]
    compared = []
    lcs = NameBlock._lcs
    monkeypatch.setattr(NameBlock, "_lcs", lambda self, probe, rows: compared.append(len(rows)) or lcs(self, probe, rows))
    block, bits = NameBlock(names), bits_of(texts)
    assert [block.best(t, bits[:, i], 85.0)[0] for i, t in enumerate(texts)] == [-1] * 20
    assert sum(compared) == 0
    near = names[7][:100] + names[7][110:]
    assert block.best(near, bits_of([near])[:, 0], 85.0) == (7, 200.0 * 230 / 470)
