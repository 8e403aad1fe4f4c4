"""Plan shapes: rule-based labelling and purge selection stay inside the JVM
with no shuffle beyond the version de-duplication, and jobs read only the
case columns they use."""

from __future__ import annotations

import re

from caselink.plans import basics

from .conftest import tables_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_labels_have_no_python_and_one_shuffle(spark):
    for job in (basics.classify_first_match, basics.keyword_label, basics.fill_blank_labels):
        plan = plan_of(job(spark, tables_dir()))
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_purge_selection_is_one_filtered_scan(spark):
    plan = plan_of(basics.filter_subject_patterns(spark, tables_dir()))
    assert "Python" not in plan
    assert plan.count("FileScan parquet") == 1


def test_jobs_read_only_the_case_columns_they_use(spark):
    plan = plan_of(basics.exact_account_link(spark, tables_dir()))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert "struct<Id:string,AccountId:string,Account_Name__c:string,LastModifiedDate:timestamp>" in schemas
    plan = plan_of(basics.filter_subject_patterns(spark, tables_dir()))
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", plan) == [
        "struct<Id:string,Subject:string,LastModifiedDate:timestamp>"]
