"""Column-level functions of the Q&A data model.

Each returns a ``Column`` so it compiles into whole-stage codegen next to
the scan; none of them evaluates Python per row.
"""

from __future__ import annotations

import datetime as dt
import re
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumlake.schemas import POST_TYPES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tags(tags: Column | str, delimiter: str = "|") -> Column:
    """Packed tag text to an array of tag names.

    The text is split at every delimiter and empty pieces are removed; order,
    repeats, case and spaces are kept.  NULL stays NULL and '' becomes [].
    Text without the delimiter (such as the old ``<a><b>`` form) stays one tag.
    """
    return F.array_remove(F.split(_col(tags), re.escape(delimiter)), "")


def post_type_label(type_id: Column | str) -> Column:
    """Label of a post type code; NULL for codes without a label and for NULL.

    The code table is a fixed 15-entry constant, so it is evaluated as a
    literal map lookup inside codegen instead of a join.
    """
    mapping = F.create_map(*chain.from_iterable((F.lit(k).cast("bigint"), F.lit(v)) for k, v in POST_TYPES))
    return F.try_element_at(mapping, _col(type_id).cast("bigint"))


def timestamp_literal(value: dt.datetime) -> Column:
    """A constant timestamp without time zone, the same in every session zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def week_start(ts: Column | str) -> Column:
    """Monday 00:00 of the week holding the timestamp (no time zone)."""
    return F.date_trunc("week", _col(ts)).cast("timestamp_ntz")


def normalize_location(location: Column | str) -> Column:
    """Free-text location compared without case or surrounding white space.

    Surrounding white space (any Unicode space) is removed and the text is
    lower-cased; an empty result becomes NULL.
    """
    trimmed = F.regexp_replace(_col(location), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    lowered = F.lower(trimmed)
    return F.when(lowered != "", lowered)


# Reputation bands by powers of ten, lowest first: (upper bound exclusive, label).
REPUTATION_BANDS: list[tuple[int | None, str]] = [
    (10, "1-9"),
    (100, "10-99"),
    (1000, "100-999"),
    (10000, "1000-9999"),
    (None, "10000+"),
]


def reputation_band(reputation: Column | str) -> Column:
    """Reputation band label; NULL reputation gives NULL."""
    rep = _col(reputation)
    expr = None
    for bound, label in REPUTATION_BANDS:
        if bound is None:
            expr = expr.when(rep.isNotNull(), F.lit(label))
        elif expr is None:
            expr = F.when(rep < bound, F.lit(label))
        else:
            expr = expr.when(rep < bound, F.lit(label))
    return expr
