"""Authors that tags have in common: exact for small tags, estimated for large ones."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from forumlake.operators.overlap import tag_author_overlap

SCHEMA = "OwnerUserId long, TagsArray array<string>"


def brute_force(rows, least):
    authors = {}
    for author, tags in rows:
        for tag in tags or []:
            if author is not None:
                authors.setdefault(tag, set()).add(author)
    pairs = {(a, b): (len(authors[a] & authors[b]), len(authors[a] | authors[b])) for a, b in combinations(sorted(authors), 2)}
    return {pair: counts for pair, counts in pairs.items() if counts[0] >= least}


def overlap(df, **options):
    return {(r["tag_a"], r["tag_b"]): (r["authors_both"], r["authors_either"]) for r in tag_author_overlap(df, **options).collect()}


def test_versatile_authors_count_but_do_not_bring_tags_together(spark):
    """Three authors use every tag; pairs need four authors in common, so each pair needs another one."""
    tags = [f"t{i}" for i in range(12)]
    rows = [(author, tags) for author in (1, 2, 3)]
    rows += [(10 + i, [tags[i], tags[(i + 1) % 12]]) for i in range(12)]
    rows += [(10, ["t0", "t1", "t1"]), (None, tags), (5, None), (6, []), (7, ["T0", " t0", "é", "z"])]
    got = overlap(spark.createDataFrame(rows, SCHEMA), least=4)
    assert got == brute_force(rows, 4)
    assert len(got) == 12


def test_large_tags_are_estimated(spark):
    """20,000 authors: every second uses "even", every third "third", all "all", ten also "rare"."""
    ids = spark.range(20_000).select(F.col("id").alias("OwnerUserId"))
    tags = F.expr("array_compact(array('all', if(OwnerUserId % 2 = 0, 'even', null), if(OwnerUserId % 3 = 0, 'third', null), if(OwnerUserId < 10, 'rare', null)))")
    rows = [tuple(r) for r in ids.select("OwnerUserId", tags).collect()]
    exact = brute_force(rows, 10)
    got = overlap(ids.withColumn("TagsArray", tags), sample=4096)
    for pair in [("all", "even"), ("all", "third"), ("even", "third")]:
        both, either = exact[pair]
        assert abs(got[pair][0] - both) <= 0.05 * either
        assert abs(got[pair][1] - either) <= 0.05 * either


def test_no_tags(spark):
    assert overlap(spark.createDataFrame([], SCHEMA)) == {}
