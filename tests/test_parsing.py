"""Line parsing: strict ingest of ratings files and per-line reasons for uploads."""

from __future__ import annotations

import math

import pytest

from ratecraft.operators import uploads

GOOD_LINES = [
    ("1::2::3::9", (1, 2, 3.0)),
    ("1::3::4.5", (1, 3, 4.5)),
    ("1::4::2::9::extra", (1, 4, 2.0)),
    (" 1 ::5:: 2 ::9", (1, 5, 2.0)),
    ("+007::0010::4e0", (7, 10, 4.0)),
    ("1::6::-1", (1, 6, -1.0)),
    ("1::7::.5::", (1, 7, 0.5)),
    ("1::9::INF", (1, 9, math.inf)),
    ("1::10::-Infinity", (1, 10, -math.inf)),
]


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


# Made-up upload lines for the test, one per failure reason.
UPLOAD_CASES = [
    ("1::2::3", None),
    ("", "too_few_fields"),
    ("   ", "too_few_fields"),
    ("userId::movieId::rating", "bad_user_id"),
    ("1:2:3", "too_few_fields"),
    ("﻿1::2::3", "bad_user_id"),
    ("1::2a::3", "bad_movie_id"),
    ("1::2::", "bad_rating"),
    ("1::2::four", "bad_rating"),
    ("1\r::2::3", "bad_user_id"),
    ("1::2\n::3", "bad_movie_id"),
    ("1::2::3\r", "bad_rating"),
    ("1::2::nan\n", "bad_rating"),
    ("1::2::3.7", None),
    ("1::2::" + "9" * 20, None),
    ("00001::+2::  7  ::123::" + "x" * 500, None),
]


def test_upload_reasons(spark):
    df = spark.createDataFrame(
        [(1, i, v) for i, (v, _) in enumerate(UPLOAD_CASES)], "upload_id long, line_no long, value string"
    ).selectExpr("upload_id", "timestamp'2026-09-01 00:00:00' AS uploaded_at", "line_no", "value")
    got = {r.line_no: r.reason for r in uploads.parse_upload_lines(df).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(UPLOAD_CASES)}
