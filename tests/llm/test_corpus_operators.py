"""Corpus operators against plain definitions, the tokenizer libraries and odd rows.

All texts, secrets and damaged records here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from caselink.llm import fingerprints, near_duplicates, pieces, secret_scan, token_store
from caselink.llm.fixity import audit_replicas, record_digests
from caselink.llm.language import language_runs, learn_languages, predict_language
from caselink.llm.mixing import damped_weights, mix_sources, pfair_schedule
from caselink.llm.neighbours import nearest_neighbours
from caselink.llm.toxicity import fit as fit_toxicity
from caselink.llm.toxicity import learn_toxicity, text_slots, toxicity_score

WORDS = "river stone cloud lamp green seven paper under winter glass token bread".split()
SCHEMA = "doc_id long, text string, lang string, source string"


def odd_documents(spark):
    """Null, empty, blank, repeated, non-Latin and very long texts."""
    texts = [None, "", " \t\n", "one", "one", "中文 текст 👍", "a b " * 60_000, "same text here", "same text here"]
    rows = [(i, t, "en", None if i % 2 else "web") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "one", None, None)], SCHEMA)


def random_texts(count: int, seed: int = 3) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randint(0, 80))) for _ in range(count)]


def test_similar_texts_share_chunks():
    text = " ".join(random_texts(40))
    moved = fingerprints.chunk_set("inserted at the front " + text)
    own = fingerprints.chunk_set(text)
    assert fingerprints.containment_of(own, moved) > 0.95
    assert fingerprints.containment_of(own, own) == 1
    assert fingerprints.containment_of(own, fingerprints.chunk_set("")) == 0
    data = np.frombuffer(text.encode(), np.uint8)
    assert fingerprints.chunk_ends(data)[-1] == len(data)


def test_covering_masks_leave_out_any_three_positions():
    masks = near_duplicates.covering_masks(3)
    rng = random.Random(1)
    for _ in range(2000):
        flips = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not mask & flips for mask in masks)


@pytest.mark.parametrize("gathered", [65_536, 3])
def test_fingerprint_links_connect_what_all_pairs_connect(spark, gathered):
    rng = random.Random(gathered)
    prints = set()
    for _ in range(6):
        at = rng.getrandbits(64)
        for _ in range(12):
            prints.add(at)
            at ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    links = [(r.a, r.b) for r in near_duplicates.fingerprint_links(table, 3, gathered).collect()]
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 3 for a, b in links)

    def groups(pairs):
        root = {p: p for p in signed}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            root[find(a)] = find(b)
        found = {}
        for p in signed:
            found.setdefault(find(p), set()).add(p)
        return sorted(map(sorted, found.values()))

    assert groups(links) == groups(close)


def test_simhash_follows_its_definition():
    for text in [*random_texts(20), "", "One", "one TWO", "É a b c"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert near_duplicates.simhash(text, 3) == expected


def test_near_duplicates_keep_one_of_each_group(spark):
    documents = odd_documents(spark)
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert groups[1] == groups[2] == 0 and groups[4] == groups[3] == 3 and groups[8] == 7
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [0, 3, 5, 6, 7]
    assert near_duplicates.near_duplicate_groups(documents.limit(0)).count() == 0


def test_pieces_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    codec, library = pieces.PieceCodec(pieces.read_model(path)), sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(2)
    parts = [*"abeth =_{}*/\n\t01.'", "é", "中", "👍", "\u2581", "²", "the", "ing", "  "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    encoded = codec.encode(pa.array([*texts, None]))
    assert encoded.to_pylist() == [*map(library.encode, texts), []]
    assert codec.decode(encoded).to_pylist() == [*map(library.decode, encoded.to_pylist()[:-1]), ""]
    noise = [[rng.randrange(3, 32000 if rng.random() < 0.5 else 259) for _ in range(5)] for _ in range(3000)]
    assert codec.decode(pa.array(noise, pa.list_(pa.int32()))).to_pylist() == [library.decode(n) for n in noise]
    assert len(codec.encode(pa.array([], pa.string()))) == len(codec.decode(pa.array([], pa.list_(pa.int32())))) == 0


def test_byte_level_ids_equal_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    library = Tokenizer.from_str(tokenizer)
    rng = random.Random(3)
    parts = [*"abts'. \n\t1-(éàß", "re", "ll", "  ", "\u00a0", "\u2009", "\u3000", "\x85", "\x1c", "β", "中", "\u0301", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(5000)]
    tokens, places = token_store.byte_level_encoder(tokenizer).tokens(pa.array([None, *texts]))
    wanted = [[], *(e.ids for e in library.encode_batch(texts, add_special_tokens=False))]
    assert [tokens[a:b].tolist() for a, b in zip(places, places[1:])] == wanted


def test_token_shards_round_trip(spark, scratch_dir):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        text = file.read()
    library = Tokenizer.from_str(text)
    documents = odd_documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    token_store.write_token_shards(documents, f"{scratch_dir}/shards", text, end_id=2, shard_tokens=50)
    rows = token_store.read_token_shards(spark, f"{scratch_dir}/shards").orderBy("doc_id").collect()
    start = 0
    for row, document in zip(rows, documents.orderBy("doc_id").collect(), strict=True):
        ids = [*library.encode(document.text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    ends = token_store.find_token(spark, f"{scratch_dir}/shards", 2).collect()
    assert len(ends) >= len(rows)


def test_wavelet_matrix_answers_like_the_sequence():
    tokens = np.random.default_rng(4).choice([3, 7, 8, 500, 50_000, 9], 3000).astype("<u4")
    matrix = token_store.WaveletMatrix.build(tokens)
    assert (matrix.tokens() == tokens).all()
    assert [matrix.access(i) for i in (0, 511, 512, 2999)] == tokens[[0, 511, 512, 2999]].tolist()
    for token in (3, 500, 4):
        assert matrix.positions(token).tolist() == np.flatnonzero(tokens == token).tolist()
        assert matrix.count(token, 100, 1700) == int((tokens[100:1700] == token).sum())


def test_trigram_queries_hold_for_every_match():
    assert secret_scan.trigram_query("AKIA[A-Z0-9]+") == [frozenset({"aki", "kia"})]
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []
    assert frozenset({"tok", "oke", "ken"}) in secret_scan.trigram_query(secret_scan.BASE_RULES[0].pattern)


def test_secrets_are_found_and_masked(spark):
    hexes = "0123456789abcdef" * 2
    texts = [f"é Token: 'abc123xyz' AKIA{'Q' * 16} {hexes}", "secret=token: abcdefgh", "api_key = short", None, "", f"password={hexes}"]
    found = secret_scan.find_secrets(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    spans = {r.doc_id: r.s for r in found.select("doc_id", secret_scan.spans_text(F.col("secrets")).alias("s")).collect()}
    assert spans == {0: "assign:2:19,access:21:41,hex:42:74", 1: "", 2: "", 3: "", 4: "", 5: "assign:0:41,hex:9:41"}
    masked = {r.doc_id: r.t for r in found.select("doc_id", secret_scan.mask_secrets(F.col("text"), F.col("secrets")).alias("t")).collect()}
    assert masked[0] == "é [secret]' [secret] [secret]" and masked[5] == "[secret]" and masked[3] is None


def test_sources_stay_less_than_a_block_from_their_exact_share():
    weights = [0.5, 2**0.5 / 10, 3**0.5 / 10, *[0.0103] * 18]
    blocks = [int(w * 90_000) for w in weights]
    done = [0] * len(weights)
    for turn, (slot, source, block) in enumerate(pfair_schedule(weights, blocks), 1):
        assert (slot, block) == (turn - 1, done[source])
        done[source] += 1
        if turn % 97 == 0 or turn < 500:
            assert all(abs(n - turn * w / sum(weights)) < 1 for n, w in zip(done, weights))
        if turn == 80_000:
            break
    rest = pfair_schedule([1, 1], [2, 5])
    assert [s for s, _, _ in rest] == [0, 1, 2, 3, 4, 6, 8] and sorted(r[1:] for r in rest) == [(0, 0), (0, 1), *((1, n) for n in range(5))]


def test_mixing_keeps_every_row(spark):
    documents = odd_documents(spark)
    mixed = mix_sources(documents, {"web": 3.0}, block_rows=2)
    assert mixed.count() == documents.count()
    assert mixed.select("mix_slot", "mix_place").distinct().count() == documents.count()
    assert mix_sources(documents.limit(0), {"web": 1.0}).count() == 0
    web = documents.where("source = 'web'").count()
    assert damped_weights(documents) == {"web": web**0.5, None: (documents.count() - web) ** 0.5}


def test_language_and_toxicity_learn_from_labels(spark):
    rng = random.Random(6)
    vocabulary = {"en": "the and thing with shall".split(), "de": "der und nicht schlecht zwei".split()}
    rows = [(i, " ".join(rng.choices(vocabulary[g], k=12)) + (" grobnak" if i % 5 == 0 else ""), g, "web") for i in range(400) for g in [("en", "de")[i % 2]]]
    documents = spark.createDataFrame(rows, SCHEMA)
    model = learn_languages(documents.where("doc_id < 300"))
    right = documents.where("doc_id >= 300").select("lang", predict_language("text", model).alias("p")).where("lang = p.language").count()
    assert right >= 98
    mixed = spark.createDataFrame([("The and thing shall with the; der und nicht schlecht zwei und",), ("",), (None,)], "text string")
    runs = [[tuple(r) for r in row.runs] for row in mixed.select(language_runs("text", model).alias("runs")).collect()]
    assert runs == [[("en", 0, 28), ("de", 30, 61)], [], []]
    labels = documents.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    machine = learn_toxicity(documents, labels.where("doc_id < 300"))
    scored = documents.where("doc_id >= 300").select((toxicity_score("text", machine) >= 0.5).alias("bad"), (F.col("doc_id") % 5 == 0).alias("real"))
    assert scored.where("bad = real").count() == 100
    odd = odd_documents(spark).select("doc_id", predict_language("text", model).alias("p"), toxicity_score("text", machine).alias("t"))
    assert {r.p.language for r in odd.where("doc_id < 3").collect()} == {"und"}
    assert odd.where("t is null or t < 0 or t > 1").isEmpty()
    assert learn_toxicity(documents.limit(0), labels).score("any") < 0.5


def test_audit_locates_damage(spark):
    rows = [(f"file {i % 2}", i * 1000, f"record {i}") for i in range(3000)]
    copy = [r for r in rows if r[1] != 7000]
    copy[100] = (*copy[100][:2], "damaged")
    schema = "archive string, offset long, record string"
    sides = [record_digests(spark.createDataFrame(r, schema)) for r in (rows, copy)]
    found = {(r.archive, r.offset, r.status) for r in audit_replicas(*sides, range_bytes=10_000).collect()}
    assert found == {("file 1", 7000, "missing"), (copy[100][0], copy[100][1], "changed")}
    assert audit_replicas(sides[0], sides[0]).isEmpty()


def test_neighbours_are_found_among_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = [rng.normal(size=8).astype(np.float32).tolist() for _ in range(300)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(300 + i, vectors[0]) for i in range(40)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("id") % 100 == 0, neighbours=10)
    near = {}
    for r in found.orderBy("query_id", "rank").collect():
        near.setdefault(r.query_id, []).append(r.id)
    assert set(near) == {0, 100, 200, 300}
    assert near[0] == list(range(300, 310)) and near[300] == [0, *range(301, 310)]
    matrix, ids = np.array([v for _, v in rows], float), np.array([i for i, _ in rows])
    for query in (100, 200):
        distance = np.sqrt(((matrix - matrix[query]) ** 2).sum(axis=1))
        assert near[query] == [int(ids[j]) for j in np.lexsort((ids, distance)) if ids[j] != query][:10]


def test_two_harmless_words_can_be_toxic_together():
    rng = random.Random(3)
    rows = []
    for _ in range(2500):
        one, other = rng.random() < 0.3, rng.random() < 0.3
        rows.append((" ".join(rng.choices(WORDS, k=20) + ["grennim"] * one + ["tolvak"] * other), int(one and other)))
    model = fit_toxicity([np.array(sorted(text_slots(t))) for t, _ in rows[:2000]], np.array([y for _, y in rows[:2000]]))
    assert model.score("grennim") < 0.5 and model.score("tolvak") < 0.5 and model.score("grennim tolvak") > 0.5
    assert sum((model.score(t) >= 0.5) == bool(y) for t, y in rows[2000:]) >= 490
