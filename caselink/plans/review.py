"""Jobs that check data before it changes: duplicates, rules, updates and thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselink.operators import audit, duplicates, linking, merge
from caselink.sources.tables import materialize, new_output_path, read_table


def group_duplicate_accounts(spark: SparkSession, tables_dir: str, threshold: int = 85) -> DataFrame:
    """Accounts that are probably one company, directly or through others."""
    return duplicates.duplicate_accounts(read_table(spark, tables_dir, "accounts"), threshold)


def merge_duplicate_accounts(spark: SparkSession, tables_dir: str, threshold: int = 85) -> DataFrame:
    """Merge each group of duplicate accounts into its first record.

    Writes new ``accounts``, ``contacts`` and ``cases`` tables into a fresh folder
    and returns the merged accounts with the rows that moved.
    """
    out = new_output_path(spark, "merge_duplicate_accounts")
    groups = group_duplicate_accounts(spark, tables_dir, threshold)
    merged = materialize(groups.where("Id != group_id").select("Id", F.col("group_id").alias("merged_into")), "merged-accounts")
    accounts = read_table(spark, tables_dir, "accounts")
    accounts.join(merged.select("Id"), "Id", "left_anti").select(accounts.columns).write.parquet(f"{out}/accounts.parquet")
    report = merged
    for name in ("contacts", "cases"):
        moved = materialize(duplicates.moved_references(read_table(spark, tables_dir, name), merged), f"moved-{name}")
        moved.drop("_from").write.parquet(f"{out}/{name}.parquet")
        counts = moved.where("_from is not null").groupBy(F.col("_from").alias("Id")).agg(F.count(F.lit(1)).alias(f"{name}_moved"))
        report = report.join(counts, "Id", "left")
    return report.na.fill(0, ["contacts_moved", "cases_moved"])


def purge_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and sole decisions of every purge rule, to find dead and dangerous ones."""
    return audit.purge_rule_report(read_table(spark, tables_dir, "cases"), read_table(spark, tables_dir, "purge_rules"))


def check_case_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the update feed into clean and quarantined rows, written side by side, and return the reasons."""
    tables = (read_table(spark, tables_dir, t) for t in ("case_updates", "accounts", "contacts", "label_vocab"))
    state = F.when(F.size("reasons") == 0, "clean").otherwise("quarantined")
    out = new_output_path(spark, "check_case_updates")
    audit.checked_updates(*tables).withColumn("state", state).write.partitionBy("state").parquet(out)
    schema = "Id string, updated_at timestamp, reasons array<string>"
    return spark.read.schema(schema).parquet(out).select("Id", "updated_at", "reasons")


def account_threshold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of account linking by name at several fuzzy thresholds."""
    return audit.account_threshold_report(read_table(spark, tables_dir, "cases"), read_table(spark, tables_dir, "accounts"))


def log_upsert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the old and new values of everything that merging the update feed changes."""
    changes = merge.upsert_changes(read_table(spark, tables_dir, "cases"), read_table(spark, tables_dir, "case_updates"))
    return materialize(changes, "upsert-change-log")


def link_cases_by_known_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that a typed name already stands for in linked cases, even if it resembles no account name."""
    return linking.link_by_known_names(read_table(spark, tables_dir, "cases"), read_table(spark, tables_dir, "accounts"))
