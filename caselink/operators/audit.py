"""Audits: what each purge rule decides, what an update feed gets wrong, and how well a threshold links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselink.functions import text as T
from caselink.operators.fuzzy import account_key_candidates
from caselink.operators.index import keyed_accounts
from caselink.operators.joins import collect_bounded, lookup_join
from caselink.operators.prep import case_versions
from caselink.operators.purge import MAX_RULES, rule_predicate
from caselink.operators.similar_names import most_similar_names
from caselink.sources.tables import materialize

THRESHOLDS = (70, 75, 80, 85, 90, 95)
LABEL_COLUMNS = {"Type": "type", "Sub_Type__c": "sub_type", "Category__c": "category"}


def purge_rule_report(cases: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule, the case versions that meet it (``hits``) and those it alone decides (``decisive``).

    A select rule decides a case that no other select rule of its set picks and
    none spares; a spare rule decides one that is picked and that no other rule
    spares.  All rules are tested in one pass, and only counts leave a task.
    """
    rows = collect_bounded(rules.select("rule_set", "rule_ord", "effect", "column_name", "op", "pattern"), MAX_RULES, "purge rules")
    none = F.array().cast("array<int>")
    found = []
    for name in sorted({r["rule_set"] for r in rows}):
        met = {
            effect: F.filter(F.array(*(
                F.when(rule_predicate(r["column_name"], r["op"], r["pattern"]), F.lit(i))
                for i, r in enumerate(rows) if r["rule_set"] == name and r["effect"] == effect
            )), lambda i: i.isNotNull()).cast("array<int>")
            for effect in ("select", "spare")
        }
        selecting, sparing = F.size(met["select"]), F.size(met["spare"])
        found += [
            F.struct(met["select"].alias("rules"), ((selecting == 1) & (sparing == 0)).alias("decided")),
            F.struct(met["spare"].alias("rules"), ((selecting > 0) & (sparing == 1)).alias("decided")),
        ]
    columns = sorted({r["column_name"] for r in rows} - {"Id", "LastModifiedDate"})
    versions = case_versions(cases, *columns)
    tested = versions.select(F.explode(F.array(*found) if found else F.array(F.struct(none.alias("rules"), F.lit(False).alias("decided")))).alias("t"))
    counts = tested.select(F.explode("t.rules").alias("rule"), "t.decided").groupBy("rule").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if("decided").alias("decisive")
    )
    listed = cases.sparkSession.createDataFrame(
        [(i, r["rule_set"], r["rule_ord"], r["effect"], r["pattern"]) for i, r in enumerate(rows)],
        "rule int, rule_set string, rule_ord int, effect string, pattern string",
    )
    return listed.join(counts, "rule", "left").select(
        "rule_set", "rule_ord", "effect", "pattern", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("hits", "decisive"))
    )


def _known(rows: DataFrame, column: str, values: DataFrame, out: str) -> DataFrame:
    """Add ``out``: whether the value of ``column`` is among ``values``, null where it is null."""
    lookup = values.select(F.col(values.columns[0]).alias(column)).where(F.col(column).isNotNull()).distinct().withColumn(out, F.lit(True))
    return lookup_join(rows, lookup, column, F.col("_row"))


def checked_updates(updates: DataFrame, accounts: DataFrame, contacts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Every row of the update feed with ``reasons``, the faults that keep it from being merged.

    In this order: duplicate_id, unknown_account, unknown_contact, unknown_type,
    unknown_sub_type, unknown_category.  Values compare exactly.
    """
    # Copies of a row stay apart by their number, which must not change when a task runs again.
    rows = materialize(updates.withColumn("_row", F.monotonically_increasing_id()), "updates")
    repeated = rows.groupBy("Id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("Id")
    tests = {"Id": (repeated, "_repeated"), "AccountId": (accounts.select("Id"), "_account"), "ContactId": (contacts.select("Id"), "_contact")}
    tests |= {c: (vocabulary.where(F.col("dimension") == d).select("label"), f"_{d}") for c, d in LABEL_COLUMNS.items()}
    found = reduce(lambda df, test: _known(df, test[0], *test[1]), tests.items(), rows)
    faults = [
        F.when(F.col("_repeated").isNotNull(), "duplicate_id"),
        F.when(~T.is_blank("AccountId") & F.col("_account").isNull(), "unknown_account"),
        F.when(~T.is_blank("ContactId") & F.col("_contact").isNull(), "unknown_contact"),
        *(F.when((F.col(c) != "") & F.col(f"_{d}").isNull(), f"unknown_{d}") for c, d in LABEL_COLUMNS.items()),
    ]
    return found.select(*updates.columns, F.filter(F.array(*faults), lambda r: r.isNotNull()).alias("reasons"))


def account_threshold_report(cases: DataFrame, accounts: DataFrame, thresholds: tuple[int, ...] = THRESHOLDS) -> DataFrame:
    """How many cases with a known account each fuzzy threshold would link by name, and how many rightly."""
    keys = accounts.select(F.col("Id").alias("AccountId")).join(
        keyed_accounts(accounts, T.plain_company_key).select(F.col("Id").alias("AccountId"), F.col("name_key").alias("true_key")), "AccountId", "left"
    ).withColumn("known", F.lit(True))
    named = case_versions(cases, "AccountId", "Account_Name__c").withColumn("typed", T.plain_company_key("Account_Name__c")).where("typed != ''")
    considered = lookup_join(named, keys, "AccountId", F.xxhash64("Id", "LastModifiedDate")).where("known").select("Id", "LastModifiedDate", "typed", "true_key")
    considered = materialize(considered, "known-accounts")
    candidates = account_key_candidates(accounts).select("ckey", "ord")
    best = most_similar_names(considered.select(F.col("typed").alias("pkey")).distinct(), candidates).select(F.col("pkey").alias("typed"), "best_key", "score")
    scored = lookup_join(considered, best, "typed", F.xxhash64("Id", "LastModifiedDate"))
    right = F.col("best_key") == F.col("true_key")
    totals = scored.agg(
        F.count(F.lit(1)).alias("cases"),
        F.array(*(
            F.struct(F.lit(t).alias("threshold"), F.count_if(F.col("score") >= t).alias("linked"), F.count_if((F.col("score") >= t) & right).alias("correct"))
            for t in thresholds
        )).alias("rows"),
    )
    return totals.select("cases", F.explode("rows").alias("r")).select(
        "r.threshold", "cases", "r.linked", "r.correct",
        F.try_divide("r.correct", "r.linked").alias("precision"), F.try_divide("r.correct", "cases").alias("recall"),
    )
