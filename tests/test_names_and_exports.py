"""Name vectors, CSV exports and streamed records against plain Python.

Names, records and ids that the tests write themselves are made up.
"""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest
from caselink.functions import text as T
from caselink.operators.exports import full_name
from caselink.streaming import records

FOLDERS = ["sf0.001", "odd"]


def trigrams(key: str) -> Counter:
    code = [ord(c) for c in f" {key} "]
    return Counter((961 * a + 31 * b + c) % 256 for a, b, c in zip(code, code[1:], code[2:]))


def dot(a: Counter, b: Counter) -> int:
    return sum(n * b[i] for i, n in a.items())


def best_by_cosine(key: str, known: list[tuple[int, str]]) -> tuple[str, float]:
    """Highest cosine by whole numbers, ties to the smallest position."""
    asked, best = trigrams(key), None
    for place, name in sorted(known):
        vector = trigrams(name)
        up, down = dot(asked, vector) ** 2, dot(vector, vector)
        if best is None or up * best[1] > best[0] * down:
            best = up, down, name
    return best[2], math.sqrt(best[0] / best[1] / dot(asked, asked))


@pytest.fixture()
def lookups(spark):
    accounts = spark.createDataFrame([("A1", "Northwind Mills Inc", 1), ("A2", "Blue Harbor", 2)], "Id string, Name string, row_ord long")
    contacts = spark.createDataFrame([("C1", "Ada Verne", "A2", 1), ("C2", "Ada Verne", "A1", 2)], "Id string, FullName string, AccountId string, row_ord long")
    return accounts, contacts


# Made-up workbook records with the ids that linking should put in.
MADE_UP = [
    ({"Account Name": "northwind mills", "Contact": "Verne, Ada", "AccountId": " ", "n": 1.5}, {"AccountId": "A2", "ContactId": "C1"}),
    ({"Account Name": "northwind mils", "AccountId": "", "ContactId": ""}, {"AccountId": "A1"}),
    ({"Account Name": "nobody", "AccountId": "kept", "note": {"deep": [1, None]}}, {"ContactId": ""}),
    ({"Contact Name": "Ada Verne", "Account Id": "", "é\n": "_x000D_"}, {"Account Id": "A2", "ContactId": "C1"}),
    ({}, {"AccountId": "", "ContactId": ""}),
]


def as_counter(objects) -> Counter:
    return Counter(json.dumps(o, sort_keys=True) for o in objects)


def test_records_are_linked_once_whatever_the_files(spark, scratch_dir, lookups):
    source, out, checkpoint = (f"{scratch_dir}/{n}" for n in ("in", "out", "checkpoint"))
    lines = [(json.dumps(r),) for r, _ in MADE_UP]
    wanted = [r | ids for r, ids in MADE_UP]
    spark.createDataFrame(lines + lines[:1], "value string").repartition(2).write.text(source)
    records.run_linked_records(spark, source, *lookups, out, checkpoint, files_per_batch=1)
    read = [json.loads(r.record) for r in records.read_linked_records(spark, out).collect()]
    assert as_counter(read) == as_counter(wanted + wanted[:1])
    # Later files continue the run; earlier ones are not read again.
    spark.createDataFrame(lines[1:2], "value string").write.mode("append").text(source)
    records.run_linked_records(spark, source, *lookups, out, checkpoint)
    read = [json.loads(r.record) for r in records.read_linked_records(spark, out).collect()]
    assert as_counter(read) == as_counter(wanted + wanted[:2])


def test_a_repeated_batch_counts_once(spark, scratch_dir, lookups):
    lines = spark.createDataFrame([(json.dumps(MADE_UP[0][0]),), ("no object",)], "value string")
    for _ in range(2):
        records.write_batch(lines, 4, *lookups, scratch_dir)
    # An attempt that stopped before its commit leaves files that nobody reads.
    lines.write.text(f"{scratch_dir}/records/batch=5/attempt=stopped")
    read = sorted(r.record for r in records.read_linked_records(spark, scratch_dir).collect())
    assert len(read) == 2 and "no object" in read
