"""Projections, de-duplication, unions and column shaping of case tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselink.functions import text as T
from caselink.sources.tables import VERSION_KEY

MIRROR_COLUMNS = ["Sub-Type", "Category"]
ENRICHED_COLUMNS = ["AccountId", "ContactId", "Type", "Sub_Type__c", "Category__c", "Sub-Type", "Category"]


def case_versions(cases: DataFrame, *cols: str) -> DataFrame:
    """One row per distinct ``(Id, LastModifiedDate)``; rows sharing both are copies."""
    wanted = list(dict.fromkeys([*VERSION_KEY, *cols]))
    return cases.select(*wanted).dropDuplicates(VERSION_KEY)


def extract_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select("Id", "Name")


def extract_contacts(contacts: DataFrame) -> DataFrame:
    return contacts.select("Id", "FirstName", "LastName")


def extract_cases(cases: DataFrame) -> DataFrame:
    """The nine fields linking and labelling need, per case version."""
    return case_versions(
        cases, "AccountId", "ContactId", "Account_Name__c", "Description",
        "Email_Summary__c", "Type", "Sub_Type__c", "Category__c",
    )


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Remove exact repeated rows (null equals null, not ""); partial aggregation
    collapses repeats map-side before the shuffle."""
    return df.dropDuplicates()


def union_exports(frames: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Append exports by column name, drop identical rows, then fill gaps with "".

    A column an export lacks is a gap; gaps become "" only after the duplicate
    removal, while nulls present in an export stay null.
    """
    parts = []
    for source, df in frames.items():
        parts.append(df.withColumn("source", F.lit(source)))
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    merged = merged.dropDuplicates()
    out = [F.col("source")]
    for c in columns:
        lacking = [s for s, df in frames.items() if c not in df.columns]
        col = F.col(c) if any(c in df.columns for df in frames.values()) else F.lit(None).cast("string")
        if lacking:
            col = F.when(F.col("source").isin(lacking), F.lit("")).otherwise(col)
        out.append(col.alias(c))
    return merged.select(*out)


def ensure_columns(df: DataFrame, names: list[str] = ENRICHED_COLUMNS) -> DataFrame:
    """Append missing output columns as "" (an existing column of any case is reused)."""
    present = {c.lower() for c in df.columns}
    missing = [n for n in names if n.lower() not in present]
    return df.withColumns({n: F.lit("") for n in missing}) if missing else df


def drop_columns(df: DataFrame, names: list[str] = MIRROR_COLUMNS) -> DataFrame:
    """Drop the named columns when present; a table without them passes unchanged."""
    return df.drop(*[n for n in names if n in df.columns])


def trim_headers(sheet_rows: DataFrame) -> DataFrame:
    """Header rows with white space stripped from each name, order and length kept."""
    return sheet_rows.where(F.col("row_ord") == 0).select(
        "path", "sheet", F.transform("cells", lambda c: T.strip_ws(c)).alias("headers")
    )


def clean_case_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """Clean spreadsheet artifacts and line feeds out of the given text columns."""
    return df.withColumns({c: T.clean_text_field(F.col(c)) for c in cols})


def clean_sheet_cells(sheet_rows: DataFrame) -> DataFrame:
    """Clean every cell of every sheet row; list length and order are kept."""
    return sheet_rows.select(
        "path", "sheet", "row_ord", F.transform("cells", lambda c: T.clean_cell(c)).alias("cells")
    )


def upsert_payload(df: DataFrame) -> DataFrame:
    """Shape enriched cases for upsert in one projection (no rename chains).

    Long text is dropped, the computed ``__c`` labels are set aside as
    ``__Sub_Type__c``/``__Category__c`` and the mirrors take their names.
    """
    keep = [c for c in df.columns if c not in (
        "Description", "Email_Summary__c", "Sub_Type__c", "Category__c", "Sub-Type", "Category")]
    return df.select(
        *[F.col(f"`{c}`") for c in keep],
        F.col("Sub_Type__c").alias("__Sub_Type__c"),
        F.col("Category__c").alias("__Category__c"),
        F.col("`Sub-Type`").alias("Sub_Type__c"),
        F.col("`Category`").alias("Category__c"),
    )
