"""Structured Streaming jobs over arriving case files.

Each job reads the case files as a stream (new files are picked up as they
land), applies the same column logic as the batch operator, and writes to a
sink with a checkpoint so that a restart neither loses nor repeats rows.

Every job maps one input row to at most one output row and uses the exactly-once
Parquet file sink, so results do not depend on how files fall into batches.

``run_*`` functions start a query with ``availableNow`` (process what is there,
then stop) and wait for it; long-running deployments pass another trigger.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caselink.functions import text as T
from caselink.operators import classify as C
from caselink.operators import purge as G
from caselink.operators.index import first_by_key, keyed_accounts, keyed_contacts
from caselink.sources.tables import table_path


def case_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The case table as a file stream.  A batch takes all new files, or ``files_per_batch``.

    The table is named through a one-name glob, which the file source accepts
    both for a single Parquet file and for a folder of part files.
    """
    path = table_path(tables_dir, "cases")
    schema = spark.read.parquet(path).schema
    parent, name = path.rsplit("/", 1)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{parent}/{{{name}}}")


def classify_stream(cases: DataFrame) -> DataFrame:
    text = C.first_match_text(F.col("Email_Summary__c"), F.col("Description"))
    return cases.select("Id", "LastModifiedDate", *[C.first_match_label(text, d).alias(d) for d in C.DIMENSIONS])


def purge_stream(cases: DataFrame, rules: DataFrame, rule_set: str = "main") -> DataFrame:
    return cases.where(G.purge_condition(G.load_rules(rules, rule_set))).select(*G.PURGE_COLUMNS)


def _with_match(cases: DataFrame, lookup: DataFrame, key: str, value: Column, stored: str, out: str) -> DataFrame:
    """Stream-static left join that adds ``out``, the first namesake's id, where ``stored`` is blank.

    Rows without a name to look up get a key of their own, which matches
    nothing and keeps them from meeting in one task.
    """
    own = F.concat(F.lit("\0"), F.xxhash64("Id", "LastModifiedDate").cast("string"))
    wanted = F.when(T.is_blank(stored) & (value != ""), value)
    found = lookup.select(F.col(key).alias("_key"), F.col("match_id").alias(out))
    return cases.withColumn("_key", F.coalesce(wanted, own)).join(found, "_key", "left").drop("_key")


def exact_account_stream(cases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account id and method of every row, by the first namesake per company key."""
    lookup = first_by_key(keyed_accounts(accounts), "name_key")
    probe = cases.select("Id", "LastModifiedDate", "AccountId", "Account_Name__c")
    j = _with_match(probe, lookup, "name_key", T.company_key("Account_Name__c"), "AccountId", "match_id")
    stored = ~T.is_blank("AccountId")
    return j.select(
        "Id", "LastModifiedDate",
        F.when(stored, F.col("AccountId")).otherwise(F.col("match_id")).alias("account_id"),
        F.when(stored, F.lit("stored")).when(F.col("match_id").isNotNull(), F.lit("exact"))
        .otherwise(F.lit("no_match")).alias("method"),
    )


def linked_stream(cases: DataFrame, accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every row with its account and contact id: stored ids stay, blank ones take the exact match or ""."""
    by_company = first_by_key(keyed_accounts(accounts), "name_key")
    by_person = first_by_key(keyed_contacts(contacts), "person_key")
    j = cases.select("Id", "LastModifiedDate", "AccountId", "ContactId", "Account_Name__c", "Contact_Name__c")
    j = _with_match(j, by_company, "name_key", T.company_key("Account_Name__c"), "AccountId", "_account")
    j = _with_match(j, by_person, "person_key", T.person_key("Contact_Name__c"), "ContactId", "_contact")
    return j.select(
        "Id", "LastModifiedDate",
        F.when(T.is_blank("AccountId"), F.coalesce("_account", F.lit(""))).otherwise(F.col("AccountId")).alias("AccountId"),
        F.when(T.is_blank("ContactId"), F.coalesce("_contact", F.lit(""))).otherwise(F.col("ContactId")).alias("ContactId"),
    )


def run_to_files(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Process everything available into an exactly-once Parquet sink, then stop."""
    q = (stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()


def read_sink(spark: SparkSession, sink: str, schema: StructType | str, form: str = "parquet") -> DataFrame:
    """What a stream has written; empty if it has not written anything yet."""
    try:
        return spark.read.schema(schema).format(form).load(sink)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
