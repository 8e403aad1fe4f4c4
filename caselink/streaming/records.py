"""Link a stream of newline-delimited JSON records to accounts and contacts.

Every micro-batch goes through the tiers of the name-linking job, which need
joins and aggregations over the batch.  A batch is written into a folder of its own
attempt, and one row in ``commits`` then makes that attempt count.  A batch that is
repeated after a stop adds another attempt with the same records, and readers take one
attempt of each batch, so nothing is lost or repeated and nothing has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselink.functions import text as T
from caselink.operators.joins import lookup_join
from caselink.plans.jobs import link_by_names
from caselink.sources.tables import materialize
from caselink.sources.workbooks import ROLE_ALIASES, role_position
from caselink.streaming.streams import read_sink

COMMITS = "batch long, attempt string"
RECORDS = "value string, batch long, attempt string"


def _bound_member(role: str) -> Column:
    """Name of the record's member that holds a role, or null."""
    names = F.map_keys("members")
    return F.get(names, role_position(names, ROLE_ALIASES[role]) - 1)


def _filled(members: Column, bound: str, added: str, match: str) -> Column:
    """The members with an id put where its member is blank; without a member for it one is added."""
    new = F.col(match).cast("variant")
    inside = F.transform_values(
        members, lambda name, value: F.when((name == F.col(bound)) & T.is_blank(value.cast("string")) & F.col(match).isNotNull(), new).otherwise(value))
    beside = F.map_concat(members, F.create_map(F.lit(added), F.coalesce(F.col(match), F.lit("")).cast("variant")))
    return F.when(F.col(bound).isNull(), beside).otherwise(inside)


def link_records(lines: DataFrame, accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row ``value`` per line: the same JSON object with its account and contact ids filled.

    Names are matched as in the name-linking job, whatever ids a record holds, and
    matches go only into blank ids.  Members keep their names and values.  Lines that
    hold no JSON object stay as they are.
    """
    roles = {role: _bound_member(role) for role in ("account_name", "contact_name", "account_id", "contact_id")}
    parsed = lines.select("value", F.from_json("value", "map<string,variant>").alias("members")).select("*", *(c.alias(r) for r, c in roles.items()))
    names = [F.coalesce(F.try_element_at("members", F.col(r)).cast("string"), F.lit("")).alias(f"{r}_text") for r in ("account_name", "contact_name")]
    # Each distinct pair of names is linked once, as if it were a case without ids.
    pair = F.to_json(F.array("account_name_text", "contact_name_text"))
    parsed = materialize(parsed.select("value", "account_id", "contact_id", *names).withColumns({"Id": pair, "line": F.monotonically_increasing_id()}), "records")
    nothing = F.lit(None).cast("string")
    cases = parsed.select(
        "Id", F.timestamp_seconds(F.lit(0)).alias("LastModifiedDate"), nothing.alias("AccountId"), nothing.alias("ContactId"),
        F.col("account_name_text").alias("Account_Name__c"), F.col("contact_name_text").alias("Contact_Name__c")).distinct()
    linked = link_by_names(materialize(cases, "record-names"), accounts, contacts)
    matches = materialize(linked.select("Id", *(F.when(F.col(c) != "", F.col(c)).alias(f"{c}_match") for c in ("AccountId", "ContactId"))), "record-matches")
    found = lookup_join(parsed, matches, "Id", F.col("line")).withColumn("members", F.from_json("value", "map<string,variant>"))
    filled = found.withColumn("members", _filled(F.col("members"), "account_id", "AccountId", "AccountId_match"))
    filled = filled.withColumn("members", _filled(F.col("members"), "contact_id", "ContactId", "ContactId_match"))
    return filled.select(F.coalesce(F.to_json("members"), "value").alias("value"))


def write_batch(lines: DataFrame, batch: int, accounts: DataFrame, contacts: DataFrame, out: str) -> None:
    """Link and write one batch, then make this attempt count."""
    attempt = uuid.uuid4().hex
    link_records(lines, accounts, contacts).write.text(f"{out}/records/batch={batch}/attempt={attempt}")
    done = lines.sparkSession.createDataFrame([(batch, attempt)], COMMITS)
    done.coalesce(1).write.mode("append").parquet(f"{out}/commits")


def run_linked_records(spark: SparkSession, source: str, accounts: DataFrame, contacts: DataFrame,
                       out: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Link all lines that have arrived in the folder ``source``, then stop.

    A later run with the same ``out`` and ``checkpoint`` goes on where this one stopped.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.text(source).where(F.trim("value") != "")
    query = lines.writeStream.foreachBatch(lambda rows, batch: write_batch(rows, batch, accounts, contacts, out))
    query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def read_linked_records(spark: SparkSession, out: str) -> DataFrame:
    """Column ``record`` of all linked records, each batch once."""
    commits = read_sink(spark, f"{out}/commits", COMMITS).groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return read_sink(spark, f"{out}/records", RECORDS, "text").join(commits, ["batch", "attempt"], "left_semi").select(F.col("value").alias("record"))
