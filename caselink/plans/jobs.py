"""Whole jobs: purge and write-back, tiered resolution and the enrichment runs.

Jobs that must leave files behind (snapshots, review logs, exports) write
them below the shared output root (``spark.checkpoint.dir``) in a fresh
folder per run and return the written table read back, which also cuts the
lineage of the long plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselink.functions import text as T
from caselink.operators import classify as C
from caselink.operators import exports as X
from caselink.operators import fuzzy as Z
from caselink.operators import linking as L
from caselink.operators import merge as M
from caselink.operators import prep as P
from caselink.operators import purge as G
from caselink.operators import resolve as R
from caselink.sources import files
from caselink.sources.tables import CASE_COLUMNS, materialize, new_output_path, read_table

KEY = ["Id", "LastModifiedDate"]


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


# -- purge and write-back ----------------------------------------------------

def purge_and_delete(cases: DataFrame, rules: DataFrame, out_dir: str) -> DataFrame:
    """Write the kept rows as a new snapshot and the doomed ids with their rule set."""
    spark = cases.sparkSession
    doomed = G.doomed_ids(cases, rules)
    doomed.write.mode("errorifexists").parquet(f"{out_dir}/doomed_ids")
    doomed = spark.read.parquet(f"{out_dir}/doomed_ids")
    G.delete_doomed(cases, doomed).write.mode("errorifexists").parquet(f"{out_dir}/cases")
    return spark.read.parquet(f"{out_dir}/cases")


def delete_auto_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases with every Id either purge rule set selects removed (all its versions)."""
    out = new_output_path(spark, "delete_auto_cases")
    return purge_and_delete(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "purge_rules"), out)


def upsert_case_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the update feed into the latest case versions; write the snapshot and the rejects."""
    out = new_output_path(spark, "upsert_case_updates")
    merged, rejected = M.upsert_by_key(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "case_updates"))
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected_updates")
    merged.write.mode("errorifexists").parquet(f"{out}/cases")
    return spark.read.parquet(f"{out}/cases")


def unlinked_after_purge(cases: DataFrame, rules: DataFrame, accounts: DataFrame, out_dir: str) -> DataFrame:
    kept = purge_and_delete(cases, rules, out_dir)
    exact = L.exact_account_link(kept, accounts).where(F.col("method") == "no_match").select(*KEY)
    fuzzy = Z.token_sort_account_link(kept, accounts)
    v = P.case_versions(kept, "Account_Name__c").join(exact, KEY, "left_semi")
    j = v.join(fuzzy.select(*KEY, "score", "account_id"), KEY, "left")
    return j.where(F.col("account_id").isNull()).select(*KEY, "Account_Name__c", F.col("score").alias("best_score"))


def unlinked_cases_after_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Human cases that neither stored id, exact nor fuzzy name matching links to an account."""
    out = new_output_path(spark, "unlinked_cases_after_purge")
    return unlinked_after_purge(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "purge_rules"),
                                _t(spark, tables_dir, "accounts"), out)


# -- resolution --------------------------------------------------------------

def resolve_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.resolve_accounts(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "accounts"),
                              _t(spark, tables_dir, "contacts"))


def resolve_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    cases = _t(spark, tables_dir, "cases")
    hints = R.resolve_accounts(cases, _t(spark, tables_dir, "accounts"), _t(spark, tables_dir, "contacts"))
    return R.resolve_contacts(cases, _t(spark, tables_dir, "contacts"), hints.select(*KEY, "account_id"))


def resolve_hybrid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.resolve_hybrid(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "accounts"),
                            _t(spark, tables_dir, "contacts"), _t(spark, tables_dir, "text_vectors"))


def link_method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case versions per linking method of the hybrid tiers, for accounts and contacts.

    Shows how much each tier (stored, exact, partial token, mention, vector,
    no match) resolves, so thresholds and tiers can be tuned on whole tables.
    """
    resolved = resolve_hybrid(spark, tables_dir)
    stacked = resolved.select(F.explode(F.array(
        F.struct(F.lit("account").alias("target"), F.col("account_method").alias("method")),
        F.struct(F.lit("contact").alias("target"), F.col("contact_method").alias("method")),
    )).alias("s")).select("s.target", "s.method")
    return stacked.groupBy("target", "method").agg(F.count(F.lit(1)).alias("cases"))


# -- name linking job --------------------------------------------------------

def link_by_names(cases: DataFrame, accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Fill missing ids from names: account tiers, contact tiers (hinted by the
    account found), then the account of the matched contact where still empty."""
    acc = materialize(R.resolve_accounts(cases, accounts, contacts), "accounts-resolved")
    con = materialize(R.resolve_contacts(cases, contacts, acc.select(*KEY, "account_id")), "contacts-resolved")
    v = P.case_versions(cases, "AccountId", "ContactId")
    j = v.join(acc.withColumnRenamed("method", "account_method"), KEY).join(
        con.withColumnRenamed("method", "contact_method"), KEY)
    contact_acc = contacts.select(F.col("Id").alias("contact_id"),
                                  F.when(~T.is_blank("AccountId"), F.col("AccountId")).alias("_contact_account"))
    j = j.join(contact_acc, "contact_id", "left")
    backfill = F.col("account_id").isNull() & F.col("_contact_account").isNotNull()
    return j.select(
        *KEY,
        F.when(~T.is_blank("AccountId"), F.col("AccountId"))
        .otherwise(F.coalesce("account_id", "_contact_account", F.lit(""))).alias("AccountId"),
        F.when(~T.is_blank("ContactId"), F.col("ContactId")).otherwise(F.coalesce("contact_id", F.lit(""))).alias("ContactId"),
        F.when(backfill & T.is_blank("AccountId"), F.lit("backfill")).otherwise(F.col("account_method")).alias("account_method"),
        "contact_method",
        T.is_blank("AccountId").alias("_needed_account"),
        T.is_blank("ContactId").alias("_needed_contact"),
    )


def summarize(linked: DataFrame, cases: DataFrame) -> DataFrame:
    """Input rows, processed versions, accounts filled and contacts filled."""
    counts = linked.agg(
        F.count_if(F.col("_needed_account") | F.col("_needed_contact")).alias("processed_rows"),
        F.count_if(F.col("_needed_account") & (F.col("AccountId") != F.lit(""))).alias("accounts_filled"),
        F.count_if(F.col("_needed_contact") & (F.col("ContactId") != F.lit(""))).alias("contacts_filled"),
    )
    total = cases.agg(F.count(F.lit(1)).alias("input_rows"))
    # Both sides are single-row aggregates.
    return total.withColumn("_k", F.lit(1)).join(counts.withColumn("_k", F.lit(1)), "_k").drop("_k")


def link_cases_by_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole name-linking run: filled ids per case version, review log and counts written."""
    out = new_output_path(spark, "link_cases_by_names")
    cases, accounts, contacts = (_t(spark, tables_dir, n) for n in ("cases", "accounts", "contacts"))
    linked = link_by_names(cases, accounts, contacts)
    linked.write.mode("errorifexists").parquet(f"{out}/cases")
    linked = spark.read.parquet(f"{out}/cases")
    review = Z.review_queue(cases, accounts, "account").select(
        F.col("review_type").alias("type"), F.col("account_name"), F.lit("").alias("contact_name"), "best_match", "score"
    ).unionByName(Z.review_queue(cases, contacts, "contact").select(
        F.col("review_type").alias("type"), F.lit("").alias("account_name"), F.col("contact_name"), "best_match", "score"))
    files.write_csv_if_rows(review, f"{out}/review_log")
    summarize(linked, cases).write.mode("errorifexists").json(f"{out}/summary")
    return linked.drop("_needed_account", "_needed_contact")


def link_cases_from_exports(spark: SparkSession, cases_csv: str, accounts_csv: str, contacts_csv: str) -> DataFrame:
    """Fill missing ids of cases from plain CSV exports, accounts and contacts each on their own.

    Headers bind in any letter case, and a missing required column raises.
    """
    cases = files.read_export(spark, cases_csv, [*KEY, "AccountId", "ContactId", "Account_Name__c", "Contact_Name__c"])
    modified = F.to_timestamp(F.concat("LastModifiedDate", F.lit("+00:00")), f"{files.TIMESTAMP_TEXT}XXX")
    versions = materialize(P.case_versions(cases.drop("row_ord").withColumn("LastModifiedDate", modified),
                                           "AccountId", "ContactId", "Account_Name__c", "Contact_Name__c"), "exported-cases")
    accounts = files.read_export(spark, accounts_csv, ["Id", "Name"])
    contacts = files.read_export(spark, contacts_csv, ["Id", "FirstName", "LastName"])
    accounts = accounts.select("Id", "row_ord", T.plain_company_key("Name").alias("key"))
    contacts = contacts.select("Id", "row_ord", T.names_person_key(X.full_name("FirstName", "LastName")).alias("key"))
    by_account = X.link_by_name(versions, accounts, "AccountId", T.plain_company_key("Account_Name__c"))
    by_contact = X.link_by_name(versions, contacts, "ContactId", T.names_person_key("Contact_Name__c"))
    return by_account.withColumnRenamed("method", "account_method").join(
        by_contact.withColumnRenamed("method", "contact_method"), KEY)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of one name-linking run."""
    cases, accounts, contacts = (_t(spark, tables_dir, n) for n in ("cases", "accounts", "contacts"))
    return summarize(link_by_names(cases, accounts, contacts), cases)


# -- enrichment job ----------------------------------------------------------

TEXT_FIELDS = ["Email_Summary__c", "Subject", "Description"]


def enrich_hybrid(cases: DataFrame, accounts: DataFrame, contacts: DataFrame, rules: DataFrame,
                  vocab: DataFrame, text_vectors: DataFrame | None) -> DataFrame:
    """Link by name, mention and vector; label by keywords, vectors, fuzzy names
    and defaults; overwrite labels where any text exists; clean the text."""
    versions = P.case_versions(cases, *[c for c in CASE_COLUMNS if c not in KEY])
    cleaned = P.clean_case_text(versions, TEXT_FIELDS)
    cleaned = materialize(cleaned, "cleaned-cases")
    resolved = materialize(R.hybrid_backfill(R.resolve_hybrid(cleaned, accounts, contacts, text_vectors), contacts),
                           "resolved")
    labels = materialize(C.classify_cascade(cleaned, rules, vocab, text_vectors), "labels")
    wide = labels.groupBy(*KEY).agg(*[
        F.max(F.when(F.col("dimension") == d, F.col("label"))).alias(f"_{d}") for d in C.DIMENSIONS
    ])
    j = cleaned.join(resolved, KEY, "left").join(wide, KEY, "left")
    gate = ~(T.is_blank("Email_Summary__c") & T.is_blank("Subject") & T.is_blank("Description"))
    out = j.withColumns({
        "AccountId": F.when(T.is_blank("AccountId"), F.coalesce("account_id", F.lit(""))).otherwise(F.col("AccountId")),
        "ContactId": F.when(T.is_blank("ContactId"), F.coalesce("contact_id", F.lit(""))).otherwise(F.col("ContactId")),
        "Type": F.when(gate, F.col("_type")).otherwise(F.col("Type")),
        "Sub_Type__c": F.when(gate, F.col("_sub_type")).otherwise(F.col("Sub_Type__c")),
        "Category__c": F.when(gate, F.col("_category")).otherwise(F.col("Category__c")),
        "Sub-Type": F.when(gate, F.col("_sub_type")).otherwise(F.col("Sub_Type__c")),
        "Category": F.when(gate, F.col("_category")).otherwise(F.col("Category__c")),
    })
    return out.select(*CASE_COLUMNS, "`Sub-Type`", "`Category`", "account_method", "contact_method")


def enrich_cases_hybrid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole enrichment run; writes the cleaned export as CSV and returns the enriched versions."""
    out = new_output_path(spark, "enrich_cases_hybrid")
    enriched = enrich_hybrid(*(_t(spark, tables_dir, n) for n in
                               ("cases", "accounts", "contacts", "keyword_rules", "label_vocab", "text_vectors")))
    enriched.write.mode("errorifexists").parquet(f"{out}/cases")
    enriched = spark.read.parquet(f"{out}/cases")
    files.write_csv(enriched.drop("account_method", "contact_method"), f"{out}/export_csv")
    return enriched


# -- free-text job -----------------------------------------------------------

def link_from_text(cases: DataFrame, accounts: DataFrame, contacts: DataFrame, threshold: float = 85.0) -> DataFrame:
    """Whole combined text against last-wins name indexes by token sort; labels
    from the fixed first-match rules fill only blank labels."""
    acc_idx = accounts.select("Id", "row_ord", T.plain_company_key("Name").alias("k"))
    con_idx = contacts.select("Id", "row_ord", T.plain_text_key(T.swap_last_first("FullName")).alias("k"))

    def last_wins(idx: DataFrame) -> DataFrame:
        return idx.where(F.col("k") != "").groupBy(F.col("k").alias("ckey")).agg(
            F.min("row_ord").alias("ord"), F.max_by("Id", "row_ord").alias("cid"))

    v = P.case_versions(cases, *[c for c in CASE_COLUMNS if c not in KEY])
    v = v.withColumn("_probe", T.plain_text_key(T.combine_text("Email_Summary__c", "Description")))
    out = v
    for name, idx, id_col in (("account", acc_idx, "AccountId"), ("contact", con_idx, "ContactId")):
        cands = last_wins(idx)
        need = out.where(T.is_blank(id_col) & (F.col("_probe") != F.lit("")))
        best = Z.most_similar_names(need.select(F.col("_probe").alias("pkey")).distinct(),
                                    cands.select("ckey", "ord"), threshold)
        hit = best.join(cands.select(F.col("ckey").alias("best_key"), "cid"), "best_key").select(
            F.col("pkey").alias("_probe"), F.col("cid").alias(f"_{name}_match"))
        out = out.join(hit, "_probe", "left").withColumn(
            id_col, F.when(T.is_blank(id_col) & F.col(f"_{name}_match").isNotNull(), F.col(f"_{name}_match"))
            .otherwise(F.col(id_col))).drop(f"_{name}_match")
    ftext = C.first_match_text(F.col("Email_Summary__c"), F.col("Description"))
    out = out.withColumns({
        col: F.when(T.is_blank(col), C.first_match_label(ftext, dim)).otherwise(F.col(col))
        for dim, col in C.LABEL_COLUMNS.items()
    })
    out = P.clean_case_text(out.drop("_probe"), TEXT_FIELDS)
    return P.drop_columns(out).select(*CASE_COLUMNS)


def link_cases_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole free-text run; writes the CSV export and returns the linked versions."""
    out = new_output_path(spark, "link_cases_from_text")
    linked = link_from_text(*(_t(spark, tables_dir, n) for n in ("cases", "accounts", "contacts")))
    linked.write.mode("errorifexists").parquet(f"{out}/cases")
    linked = spark.read.parquet(f"{out}/cases")
    files.write_csv(linked, f"{out}/export_csv")
    return linked


# -- the runbook -------------------------------------------------------------

def refresh_cases_runbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purge machine cases, enrich the rest, shape the upsert payload and merge it
    into the case table; returns the merged snapshot."""
    out = new_output_path(spark, "refresh_cases_runbook")
    cases = _t(spark, tables_dir, "cases")
    kept = purge_and_delete(cases, _t(spark, tables_dir, "purge_rules"), f"{out}/purge")
    enriched = enrich_hybrid(kept, *(_t(spark, tables_dir, n) for n in
                                     ("accounts", "contacts", "keyword_rules", "label_vocab", "text_vectors")))
    payload = P.upsert_payload(enriched.drop("account_method", "contact_method"))
    payload.write.mode("errorifexists").parquet(f"{out}/payload")
    payload = spark.read.parquet(f"{out}/payload")
    latest = M.latest_versions(payload, ["Id", *M.UPDATE_FIELDS, "LastModifiedDate"])
    updates = latest.withColumnRenamed("LastModifiedDate", "updated_at")
    stored = tuple(c for c in CASE_COLUMNS if c not in ("Id", *M.UPDATE_FIELDS, "LastModifiedDate"))
    merged, rejected = M.upsert_by_key(kept, updates, stored=stored)
    merged = merged.select(CASE_COLUMNS)
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected_updates")
    merged.write.mode("errorifexists").parquet(f"{out}/cases")
    return spark.read.parquet(f"{out}/cases")


def load_lookup_exports(spark: SparkSession, tables_dir: str,
                        exports: tuple[str, ...] = ("accounts", "contacts")) -> DataFrame:
    """Account and contact exports as one table; a missing export is empty."""
    return files.load_lookups(spark, {n: f"{tables_dir.rstrip('/')}/{n}.parquet" for n in exports},
                              f"{tables_dir.rstrip('/')}/cases.parquet")
