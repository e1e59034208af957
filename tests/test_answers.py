"""Answer latency and unanswered questions against brute-force and reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlake.operators.answers import answer_latency
from forumlake.operators.staging import stage_posts
from forumlake.schemas import POST_FIELDS


def _pct(values, p):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    return float(np.percentile(vals, p * 100, method="inverted_cdf"))


def test_latency_of_posts_a_century_apart(spark):
    rows = [(1, 1, None, dt.datetime(2024, 1, 1), "|a|"), (2, 2, 1, dt.datetime(2132, 1, 1), None)]
    posts = spark.createDataFrame(rows, "Id bigint, PostTypeId bigint, ParentId bigint, CreationDate timestamp_ntz, Tags string")
    missing = [F.lit(None).cast(t).alias(n) for n, t in POST_FIELDS if n not in posts.columns]
    (row,) = answer_latency(stage_posts(posts.select("*", *missing))).collect()
    assert row.median_hours_to_first_answer == (dt.datetime(2132, 1, 1) - dt.datetime(2024, 1, 1)).days * 24
