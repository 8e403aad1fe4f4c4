"""Jobs over a folder of tables: names, indexes, exact links, purge, labels.

Every function takes ``(spark, tables_dir)`` (plus keyword parameters), reads
the tables it needs from ``tables_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselink.functions import text as T
from caselink.operators import classify as C
from caselink.operators import index as I
from caselink.operators import linking as L
from caselink.operators import prep as P
from caselink.operators import purge as G
from caselink.sources.tables import read_table


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


# -- names and indexes -------------------------------------------------------

def normalize_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company match key of every account."""
    return _t(spark, tables_dir, "accounts").select("Id", T.company_key("Name").alias("name_key"))


def normalize_contact_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person match key of every contact (``Last, First`` swapped)."""
    return _t(spark, tables_dir, "contacts").select("Id", T.person_key("FullName").alias("person_key"))


def account_name_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.account_name_index(_t(spark, tables_dir, "accounts"))


def contact_name_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.contact_name_index(_t(spark, tables_dir, "contacts"))


def distinct_account_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.distinct_keys(I.keyed_accounts(_t(spark, tables_dir, "accounts")))


def last_wins_account_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.last_wins_index(_t(spark, tables_dir, "accounts"))


def filter_blank_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.usable_keys(_t(spark, tables_dir, "accounts"), _t(spark, tables_dir, "contacts"))


def union_lookup_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    acc = _t(spark, tables_dir, "accounts").select("Id", "Name", "row_ord")
    con = _t(spark, tables_dir, "contacts").select(
        "Id", "FirstName", "LastName", "FullName", "AccountId", "Email", "row_ord")
    return P.union_exports(
        {"account": acc, "contact": con},
        ["Id", "Name", "FirstName", "LastName", "FullName", "AccountId", "Email", "row_ord"],
    )


# -- projections and cleaning ------------------------------------------------

def extract_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.extract_accounts(_t(spark, tables_dir, "accounts"))


def extract_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.extract_contacts(_t(spark, tables_dir, "contacts"))


def extract_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.extract_cases(_t(spark, tables_dir, "cases"))


def dedupe_case_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.dedupe_rows(_t(spark, tables_dir, "cases"))


def combine_case_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = P.case_versions(_t(spark, tables_dir, "cases"), "Email_Summary__c", "Subject", "Description")
    raw = T.combine_text("Email_Summary__c", "Subject", "Description")
    return v.select("Id", "LastModifiedDate", raw.alias("raw_text"), T.normalize_text(raw).alias("text_key"))


def weighted_case_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = P.case_versions(_t(spark, tables_dir, "cases"), "Email_Summary__c", "Subject", "Description")
    return v.select("Id", "LastModifiedDate",
                    T.weighted_text("Email_Summary__c", "Subject", "Description").alias("weighted_text"))


def clean_case_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["Email_Summary__c", "Subject", "Description"]
    df = _t(spark, tables_dir, "cases").select("Id", "LastModifiedDate", *cols)
    return P.clean_case_text(df, cols)


def clean_sheet_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.clean_sheet_cells(_t(spark, tables_dir, "sheet_rows"))


def trim_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.trim_headers(_t(spark, tables_dir, "sheet_rows"))


# -- exact linking -----------------------------------------------------------

def filter_unresolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.unresolved(_t(spark, tables_dir, "cases"))


def exact_account_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.exact_account_link(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "accounts"))


def exact_contact_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.exact_contact_link(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "contacts"))


def fill_blank_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.fill_blank_ids(
        _t(spark, tables_dir, "cases"), _t(spark, tables_dir, "accounts"), _t(spark, tables_dir, "contacts"))


def account_via_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.account_via_contact(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "contacts"))


def prefer_account_with_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.prefer_account_with_contacts(
        _t(spark, tables_dir, "cases"), _t(spark, tables_dir, "accounts"), _t(spark, tables_dir, "contacts"))


def prefer_contact_in_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    cases = _t(spark, tables_dir, "cases")
    hints = L.exact_account_link(cases, _t(spark, tables_dir, "accounts")).select(
        "Id", "LastModifiedDate", "account_id")
    return L.prefer_contact_in_account(cases, _t(spark, tables_dir, "contacts"), hints)


def backfill_account_from_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.backfill_account(
        _t(spark, tables_dir, "cases"), _t(spark, tables_dir, "accounts"), _t(spark, tables_dir, "contacts"))


# -- purge -------------------------------------------------------------------

def filter_subject_patterns(spark: SparkSession, tables_dir: str, rule_set: str = "main") -> DataFrame:
    return G.subject_matches(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "purge_rules"), rule_set)


def filter_blocked_senders(spark: SparkSession, tables_dir: str, rule_set: str = "main") -> DataFrame:
    return G.blocked_senders(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "purge_rules"), rule_set)


def exclude_replies(spark: SparkSession, tables_dir: str, rule_set: str = "main") -> DataFrame:
    return G.not_replies(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "purge_rules"), rule_set)


def exclude_protected_ids(spark: SparkSession, tables_dir: str, rule_set: str = "main") -> DataFrame:
    return G.not_protected(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "purge_rules"), rule_set)


def purge_auto_cases(spark: SparkSession, tables_dir: str, rule_set: str = "main") -> DataFrame:
    return G.purge_candidates(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "purge_rules"), rule_set)


# -- labels ------------------------------------------------------------------

def keyword_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.keyword_score_rows(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "keyword_rules"))


def keyword_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.keyword_label_rows(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "keyword_rules"))


def classify_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.classify_first_match(_t(spark, tables_dir, "cases"))


def fill_blank_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.fill_blank_labels(_t(spark, tables_dir, "cases"))


def default_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.default_labels(_t(spark, tables_dir, "label_vocab"))


def enforce_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.enforce_vocabulary(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "label_vocab"))


def fuzzy_label(spark: SparkSession, tables_dir: str, threshold: float = 75.0) -> DataFrame:
    v = P.case_versions(_t(spark, tables_dir, "cases"), "Email_Summary__c", "Subject", "Description").select(
        "Id", "LastModifiedDate", T.weighted_text("Email_Summary__c", "Subject", "Description").alias("weighted_text"))
    return C.fuzzy_label_rows(v, _t(spark, tables_dir, "label_vocab"), threshold)


def classify_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.classify_cascade(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "keyword_rules"),
                              _t(spark, tables_dir, "label_vocab"), _t(spark, tables_dir, "text_vectors"))


def classify_unweighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.classify_unweighted(_t(spark, tables_dir, "cases"), _t(spark, tables_dir, "keyword_rules"),
                                 _t(spark, tables_dir, "label_vocab"), _t(spark, tables_dir, "text_vectors"))
