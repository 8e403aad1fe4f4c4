"""Table access and the shared output folder.

Tables live as ``<tables_dir>/<name>.parquet``.  Readers select columns early so
that Parquet scans read only what a job needs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CASE_COLUMNS = [
    "Id", "AccountId", "ContactId", "Account_Name__c", "Contact_Name__c",
    "Email_Summary__c", "Subject", "Description", "Type", "Sub_Type__c",
    "Category__c", "Status", "Assign_To__c", "SuppliedName", "SuppliedEmail",
    "CreatedDate", "LastModifiedDate",
]

VERSION_KEY = ["Id", "LastModifiedDate"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def output_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Outputs and streaming checkpoints go below it so that every executor sees
    them and they survive the loss of any one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    return root.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared output root, unique to this run."""
    return f"{output_root(spark)}/caselink/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared output root and read it back.

    Used between the tiers of long multi-stage jobs: it cuts the lineage (so
    plans do not grow with every tier and a lost executor does not recompute
    earlier tiers) and lets a result that is used twice be computed once.
    """
    path = new_output_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
