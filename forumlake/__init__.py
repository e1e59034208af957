"""forumlake: a Spark-native medallion pipeline for question-and-answer site data.

Raw XML dumps of posts and users become typed bronze tables, are checked by
declarative quality rules, curated into a staged posts table that is kept
current by incremental upserts, and published as gold marts (tag popularity,
trends, author engagement, one-big-table).  Every step is a DataFrame
function, so Catalyst plans and optimises the whole chain.
"""

__all__ = ["schemas", "runtime"]
