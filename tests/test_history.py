"""As-of records, sessions, leagues, bands and bursts against reference SQL and brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from forumlake.operators.history import author_sessions, posts_users_as_posted
from forumlake.operators.staging import stage_posts
from forumlake.schemas import POST_FIELDS, USER_FIELDS


def _rows(spark, fields, rows):
    """Rows given by some of the columns in ``fields``; the others are NULL."""
    given = list(rows[0])
    kinds = dict(fields)
    frame = spark.createDataFrame([tuple(r[c] for c in given) for r in rows], ", ".join(f"{c} {kinds[c]}" for c in given))
    return frame.select(*[F.col(c) if c in given else F.lit(None).cast(t).alias(c) for c, t in fields])


def test_record_known_at_the_very_moment_applies(spark):
    day = dt.datetime(2020, 3, 1)
    later = day + dt.timedelta(days=40)
    fields = [("extracted_at", "timestamp_ntz"), *USER_FIELDS]
    versions = _rows(spark, fields, [{"extracted_at": day, "Id": 1, "Reputation": 5}, {"extracted_at": later, "Id": 1, "Reputation": 9}])
    second = dt.timedelta(seconds=1)
    times = [day - second, day, later - second, later, later + dt.timedelta(days=999), None]
    posts = _rows(spark, POST_FIELDS, [{"Id": i, "OwnerUserId": 1, "CreationDate": t} for i, t in enumerate(times)])
    got = {r.PostId: r.Reputation for r in posts_users_as_posted(stage_posts(posts), versions).collect()}
    assert got == {0: None, 1: 5, 2: 5, 3: 9, 4: 9, 5: None}


def test_sessions_end_after_exactly_a_day(spark):
    start = dt.datetime(2020, 1, 1, 20)
    almost, full = dt.timedelta(hours=23, minutes=59), dt.timedelta(hours=24)
    times = [start, start + almost, start + almost + full]
    posts = _rows(spark, POST_FIELDS, [{"Id": i, "OwnerUserId": 1, "CreationDate": t, "PostTypeId": 1} for i, t in enumerate(times)])
    got = sorted((r.session_start, r.session_end, r.posts) for r in author_sessions(posts).collect())
    assert got == [(times[0], times[1], 2), (times[2], times[2], 1)]
