"""Shared pieces of the reference SQL that restates what the jobs compute.

The SQL is plain ANSI-style SQL over the stored tables (as views named after
them) and is run by an independent engine in the tests to check the jobs.
"""

from forumlake.schemas import POST_COLUMNS, POST_TYPES, STAGED_COLUMNS

POST_TYPE_CASE = (
    "CASE PostTypeId "
    + " ".join(f"WHEN {k} THEN '{v}'" for k, v in POST_TYPES)
    + " END"
)

# Packed tags as an array of names.
TAGS_ARRAY = "list_filter(string_split(Tags, '|'), lambda x: x <> '')"

STAGED_SELECT = ", ".join(
    "Id AS PostId" if c == "PostId" else c
    for c in STAGED_COLUMNS
    if c not in ("TagsArray", "PostType")
) + (
    f", {TAGS_ARRAY} AS TagsArray, {POST_TYPE_CASE} AS PostType"
)


def staged_from(table: str, lead: str = "") -> str:
    """SELECT staging the posts columns of ``table`` (optionally with leading columns)."""
    prefix = f"{lead}, " if lead else ""
    return f"SELECT {prefix}{STAGED_SELECT} FROM {table}"


STAGED_CTE = f"staged AS ({staged_from('posts')})"

RAW_POST_LIST = ", ".join(POST_COLUMNS)

# One row per post id: the latest activity, then the best score, then the other columns in order.
LATEST_FIRST = ", ".join(
    f"{c} DESC NULLS LAST" for c in ["LastActivityDate", "Score", *[c for c in POST_COLUMNS if c not in ("LastActivityDate", "Score")]]
)
CURRENT_CTE = f"""cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Id ORDER BY {LATEST_FIRST}) AS rn FROM posts WHERE Id IS NOT NULL
  ) WHERE rn = 1
)"""
