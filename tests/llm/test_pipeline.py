"""The corpus pipeline from end to end, on made-up documents, insults and keys."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from caselink.llm.mixing import in_mixed_order, mix_sources
from caselink.llm.secret_scan import find_secrets, mask_secrets

WORDS = [f"{a}{b}" for a in "ba de fi go lu mar nes pi".split() for b in "tan vel rok sim dun".split()]
KEY_LINES = ["MIIEowIBAAKCAQEA7bq3Yz", "x9Qk2mLr8TnVw4Hs6Jd1Pf", "Zg5=="]


def test_stages_take_effect_and_keep_the_mixed_order(spark, scratch_dir):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(WORDS, k=60)) + (" grobnak" if i % 6 == 0 else ""), "en", "web" if i % 3 else "books", 1) for i in range(600)]
    rows += [(1000, rows[1][1], "en", "web", 1), (1001, f"{rows[2][1]} password = hunter22secret", "en", "web", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.repartition(4).write.parquet(f"{scratch_dir}/documents.parquet")
    documents.select("doc_id", (F.col("doc_id") % 6 == 0).cast("int").alias("toxic")).write.parquet(f"{scratch_dir}/labels.parquet")
    tokens = corpus_pipeline.run(spark, scratch_dir).orderBy("mix_file", "mix_row").collect()
    kept = [r.doc_id for r in tokens]
    assert len(kept) == len(set(kept)) and set(kept) <= {i for i, *_ in rows if i % 6} and len(kept) >= 490
    assert 1000 not in kept
    # Two sources in proportions near 1 to 1.4 take turns from beginning to end.
    books = [r.source == "books" for r in tokens]
    total = sum(books) / len(books)
    assert all(abs(sum(books[:n]) - n * total) <= 48 for n in range(0, len(books), 16) if n < 300)
    assert all(r.n_tokens == len(r.ids) > 0 for r in tokens)


def test_mixed_rows_are_written_in_order(spark, scratch_dir):
    documents = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
    mixed = mix_sources(documents, {"s0": 1.0, "s1": 2.0, "s2": 3.0})
    in_mixed_order(mixed).write.parquet(f"{scratch_dir}/mixed")
    stored = spark.read.parquet(f"{scratch_dir}/mixed").select("mix_slot", "mix_place", "_metadata.file_name", "_metadata.row_index")
    places = [(r.mix_slot, r.mix_place) for r in stored.orderBy("file_name", "row_index").collect()]
    assert places == sorted(places) and len(set(places)) == 5000


def test_whole_private_keys_are_masked(spark):
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    header = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00", ""]
    texts = {
        1: ("\n".join(["before", begin, *KEY_LINES, end, "after it."]), "before\n[secret]\nafter it."),
        2: ("\r\n".join([begin, *header, *KEY_LINES, end]), "[secret]"),
        3: ("\n".join([begin, *KEY_LINES, "", "Some prose follows."]), "[secret]\n\nSome prose follows."),
        4: (f"{begin} is how such a key begins.", "[secret] is how such a key begins."),
        5: ("\n".join([begin, *KEY_LINES * 200]), "[secret]"),
    }
    names = "doc_id long, text string, _rules int, _key int, rules int, key int, row int, secrets int"
    table = spark.createDataFrame([(i, t, 1, 2, 3, 4, 5, 6) for i, (t, _) in texts.items()], names)
    found = find_secrets(table).withColumn("text", mask_secrets(F.col("text"), F.col("secrets")))
    assert {r.doc_id: r.text for r in found.collect()} == {i: masked for i, (_, masked) in texts.items()}
    assert {tuple(r) for r in found.select("_rules", "_key", "rules", "key", "row").collect()} == {(1, 2, 3, 4, 5)}


def test_columns_of_any_name_pass_all_stages(spark):
    names = ["_rules", "_source", "_copy", "_key", "row", "stream", "block", "number", "name", "copy", "known"]
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{n}` int" for n in names)
    table = spark.createDataFrame([(i, f"text number {i}", "web", *range(len(names))) for i in range(20)], schema)
    once = corpus_pipeline.keep_one_of_near_duplicates(spark, table, "")
    mixed = mix_sources(find_secrets(once).drop("secrets"), {"web": 1.0})
    assert mixed.columns == [*table.columns, "mix_slot", "mix_place"]
    assert {tuple(r) for r in mixed.select(*names).collect()} == {tuple(range(len(names)))}
