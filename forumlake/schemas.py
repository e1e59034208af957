"""Column layouts of the raw, staged and mart tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw posts: the 22 columns of the posts table and of the posts dump records.
POST_FIELDS: list[tuple[str, str]] = [
    ("Id", "bigint"),
    ("PostTypeId", "bigint"),
    ("ParentId", "bigint"),
    ("AcceptedAnswerId", "bigint"),
    ("CreationDate", "timestamp_ntz"),
    ("Score", "bigint"),
    ("ViewCount", "bigint"),
    ("Body", "string"),
    ("OwnerUserId", "bigint"),
    ("OwnerDisplayName", "string"),
    ("LastEditorUserId", "bigint"),
    ("LastEditorDisplayName", "string"),
    ("LastEditDate", "timestamp_ntz"),
    ("LastActivityDate", "timestamp_ntz"),
    ("Title", "string"),
    ("Tags", "string"),
    ("AnswerCount", "bigint"),
    ("CommentCount", "bigint"),
    ("FavoriteCount", "bigint"),
    ("ClosedDate", "timestamp_ntz"),
    ("CommunityOwnedDate", "timestamp_ntz"),
    ("ContentLicense", "string"),
]

# Raw users: the 12 columns of the users table and of the users dump records.
USER_FIELDS: list[tuple[str, str]] = [
    ("Id", "bigint"),
    ("AccountId", "bigint"),
    ("DisplayName", "string"),
    ("Reputation", "bigint"),
    ("CreationDate", "timestamp_ntz"),
    ("LastAccessDate", "timestamp_ntz"),
    ("Location", "string"),
    ("WebsiteUrl", "string"),
    ("AboutMe", "string"),
    ("Views", "bigint"),
    ("UpVotes", "bigint"),
    ("DownVotes", "bigint"),
]

POST_COLUMNS = [n for n, _ in POST_FIELDS]
USER_COLUMNS = [n for n, _ in USER_FIELDS]

# Staged posts: raw posts with Id renamed PostId in place, Tags dropped,
# then the parsed tag array and the post type label appended.
STAGED_COLUMNS = ["PostId" if c == "Id" else c for c in POST_COLUMNS if c != "Tags"] + [
    "TagsArray",
    "PostType",
]

# Extract metadata carried by the weekly change feed ahead of the post columns.
VERSION_COLUMNS = ["batch_id", "extracted_at"]

# Post type codes and labels of the site's data model.  Codes 11, 16 and 18
# have no label and stage to NULL.
POST_TYPES: list[tuple[int, str]] = [
    (1, "Question"),
    (2, "Answer"),
    (3, "Orphaned tag wiki"),
    (4, "Tag wiki excerpt"),
    (5, "Tag wiki"),
    (6, "Moderator nomination"),
    (7, "Wiki placeholder"),
    (8, "Privilege wiki"),
    (9, "Article"),
    (10, "HelpArticle"),
    (12, "Collection"),
    (13, "ModeratorQuestionnaireResponse"),
    (14, "Announcement"),
    (15, "CollectiveDiscussion"),
    (17, "CollectiveCollection"),
]


_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "timestamp_ntz": T.TimestampNTZType()}


def struct_type(fields: list[tuple[str, str]]) -> T.StructType:
    """A nullable StructType from (name, SQL type) pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in fields])


POSTS_SCHEMA = struct_type(POST_FIELDS)
USERS_SCHEMA = struct_type(USER_FIELDS)
