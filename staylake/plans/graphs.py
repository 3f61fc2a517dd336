"""Reporting lines and guest identities, found by iterating joins to a fixed point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.text import email_key
from staylake.operators.graph import follow_to_root, min_label_components
from staylake.sources import Tables, job


@job
def supervisor_chain(db: Tables) -> DataFrame:
    """Top of each employee's reporting line and its length; cycles flagged.

    The walk follows supervisor_id until an id with no supervisor or no
    employee row. A walk that revisits an id is a cycle: top and depth are null.
    """
    steps = db.employee_details.select(F.col("user_id").alias("node"), F.col("supervisor_id").alias("next"))
    walked = follow_to_root(steps)
    return (db.employee_details.select("user_id")
            .join(walked.withColumnRenamed("node", "user_id"), "user_id")
            .select("user_id", F.col("root").alias("top_id"), F.col("depth").cast("int").alias("depth"), "in_cycle"))


SUPERVISOR_CHAIN_SQL = """
WITH RECURSIVE walk(start, node, depth, path, revisit) AS (
  SELECT user_id, user_id, 0, [user_id], false FROM employee_details
  UNION ALL
  SELECT w.start, e.supervisor_id, w.depth + 1, list_append(w.path, e.supervisor_id),
         list_contains(w.path, e.supervisor_id)
  FROM walk w JOIN employee_details e ON e.user_id = w.node
  WHERE e.supervisor_id IS NOT NULL AND NOT w.revisit)
SELECT start AS user_id,
       CASE WHEN bool_or(revisit) THEN NULL ELSE arg_max(node, depth) END AS top_id,
       CAST(CASE WHEN bool_or(revisit) THEN NULL ELSE max(depth) END AS INTEGER) AS depth,
       bool_or(revisit) AS in_cycle
FROM walk GROUP BY start
"""


@job
def guest_identity_clusters(db: Tables) -> DataFrame:
    """Accounts that are probably one person: linked by a normalised e-mail or an identical phone, transitively.

    Each e-mail or phone group links its accounts to the group's smallest id
    (a star, never all pairs); components of those links are the clusters,
    labelled by their smallest user_id.
    """
    users = db.users.select("user_id", email_key(F.col("email")).alias("email_key"), "phone_number")

    def star(key: str) -> DataFrame:
        keyed = users.filter(F.col(key).isNotNull()).select("user_id", key)
        first = keyed.groupBy(key).agg(F.min("user_id").alias("dst"))
        return keyed.join(first, key).select(F.col("user_id").alias("src"), "dst")

    labels = min_label_components(users.select(F.col("user_id").alias("node")),
                                  star("email_key").unionByName(star("phone_number")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("user_id"), F.col("label").alias("cluster_id"), "cluster_size"))


GUEST_IDENTITY_CLUSTERS_SQL = r"""
WITH RECURSIVE u AS (
  SELECT user_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, phone_number FROM users),
links AS (
  SELECT a.user_id AS src, b.user_id AS dst FROM u a JOIN u b ON a.email_key = b.email_key AND a.user_id <> b.user_id
  UNION
  SELECT a.user_id, b.user_id FROM u a JOIN u b ON a.phone_number = b.phone_number AND a.user_id <> b.user_id),
reach(start, node) AS (
  SELECT user_id, user_id FROM u
  UNION
  SELECT r.start, l.dst FROM reach r JOIN links l ON l.src = r.node)
SELECT start AS user_id, min(node) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY start
"""
