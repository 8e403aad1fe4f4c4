"""Ranks over large and tied keys, version keys in other time zones, and the runbook's merge."""

from __future__ import annotations

from pyspark.sql import functions as F
from caselink.operators.index import keyed_contacts
from caselink.operators.joins import global_rank
from caselink.plans import jobs
from caselink.sources.tables import CASE_COLUMNS

from .conftest import tables_dir


def test_rank_finds_every_row_of_a_large_table(spark, scratch_dir):
    rows = 2_000_000
    keys = spark.range(rows).select(F.concat(F.lit("key "), F.col("id")).alias("key"), (F.col("id") * 3).alias("ord"))
    global_rank(keys.repartition(7, "key"), "ord", "rank").write.parquet(f"{scratch_dir}/ranks")
    ranked = spark.read.parquet(f"{scratch_dir}/ranks")
    assert ranked.count() == rows
    assert ranked.where("rank != ord / 3 + 1").isEmpty()


def test_rank_is_shared_by_ties(spark):
    table = spark.createDataFrame([(5,), (1,), (5,), (9,)], "ord int")
    assert sorted((r.ord, r.rank) for r in global_rank(table, "ord", "rank").collect()) == [(1, 1), (5, 2), (5, 2), (9, 4)]


def test_contact_names_come_from_first_and_last_name(spark):
    # Invented names.
    export = spark.createDataFrame([("1", "Ada", "Verne", None, 0), ("2", None, "Moss", None, 1)],
                                   "Id string, FirstName string, LastName string, AccountId string, row_ord long")
    assert {r.person_key for r in keyed_contacts(export).collect()} == {"ada verne", "moss"}


def test_runbook_updates_cases_with_several_versions(spark):
    merged = jobs.refresh_cases_runbook(spark, tables_dir())
    assert merged.columns == CASE_COLUMNS
    cases = spark.read.parquet(f"{tables_dir()}/cases.parquet").dropDuplicates(["Id", "LastModifiedDate"])
    subjects = cases.groupBy("Id").agg(F.count("*").alias("versions"), F.max_by(F.struct("Subject"), "LastModifiedDate").alias("last"))
    rows = merged.join(subjects, "Id").where("versions > 1").collect()
    assert rows
    assert all(r.Subject == r["last"].Subject for r in rows)
    assert all(r.Type and r.Category__c for r in rows if (r.Description or "").strip())
