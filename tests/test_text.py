"""Golden values for the column functions that clean and key names and text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caselink.functions import text as T

ODD = [
    None,
    "",
    "   ",
    "　\t\n",
    "Acme Inc.",
    "ACME, INC",
    "L.L.C. Holdings",
    "José  Café_x000D_",
    "Smith, John",
    "Smith, John, Jr",
    "Company Inc",
    "co-op + partners",
    "Acme Corp ",
]


def values(spark, fn, inputs=ODD):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(inputs)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_normalize_text(spark):
    got = values(spark, T.normalize_text)
    assert got == [
        "", "", "", "", "acme inc", "acme inc", "l l c holdings", "jos caf",
        "smith john", "smith john jr", "company inc", "co-op + partners", "acme corp",
    ]


def test_company_key_removes_legal_forms_anywhere(spark):
    got = values(spark, T.company_key)
    assert got == [
        "", "", "", "", "acme", "acme", "l l c holdings", "jos caf",
        "smith john", "smith john jr", "", "co-op + partners", "acme",
    ]


def test_plain_company_key_keeps_artifact_token(spark):
    got = values(spark, T.plain_company_key, ["José  Café_x000D_", "co-op + partners", "Acme Corp."])
    assert got == ["jos caf x000d", "op partners", "acme"]


def test_person_keys_swap_last_first(spark):
    assert values(spark, T.person_key, ["Smith, John", "Smith, John, Jr", "John Smith", " , ", None]) == [
        "john smith", "john smith", "john smith", "", "",
    ]
    assert values(spark, T.names_person_key, ["O'Neil-Ray, Ann_x000D_", "Ray + Co"]) == [
        "ann x000d o neil-ray", "ray co",
    ]


def test_strip_and_blank_use_python_white_space(spark):
    inputs = [" a b　", "\x1c\x1d", "x", None]
    assert values(spark, T.strip_ws, inputs) == ["a b", "", "x", None]
    assert values(spark, T.is_blank, inputs) == [False, True, False, True]


def test_clean_text_field_and_cell(spark):
    inputs = ["  a_x000D_\nb  c\r", None, "\t"]
    assert values(spark, T.clean_text_field, inputs) == ["a  b  c", None, ""]
    assert values(spark, T.clean_cell, inputs) == ["a  b  c", "", ""]


def test_weighted_text_repeats_fields(spark):
    df = spark.createDataFrame([("Sum", "Subj", None)], "s string, j string, d string")
    got = df.select(T.weighted_text("s", "j", "d")).first()[0]
    assert got == "sum sum sum subj subj"


def test_token_sort(spark):
    assert values(spark, T.token_sort, ["b a  c", "", "zeta alpha"]) == ["a b c", "", "alpha zeta"]


@pytest.mark.parametrize("raw", ["Acme Inc", "ACME", "x"])
def test_keys_are_idempotent(spark, raw):
    once = values(spark, T.company_key, [raw])[0]
    assert values(spark, T.company_key, [once])[0] == once
