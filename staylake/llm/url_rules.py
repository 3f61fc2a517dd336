"""Allow and block rules for web addresses, joined to any number of addresses by sorted sweeps.

A rule names a host and a path prefix. It covers the host, its subdomains, and the paths that begin with its path. With
a host's labels reversed, `www.example.net` becomes `net.example.www.`, and all hosts below `example.net` form one
interval of the sort order. Such intervals are nested or apart, never crossing.

A sweep sorts interval beginnings and points together. At each point the intervals that may cover it are the latest one
begun and those around that one: the stack of open intervals. The first sweep finds each address's ruled hosts, the
second the longest path prefix under each of them. Points are dealt to blocks by hash and every block sees all rules, so
one busy host does not load one task. Everything runs as built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Verdict for addresses that no rule covers.
DEFAULT_VERDICT = "allow"
EXAMPLE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
                 ("org", "/fr/", "allow")]


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, ASCII letters lower-cased; empty without `://`."""
    found = F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", 2), F.lit(""))


def reversed_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, "[.]", -1)), "."), F.lit("."))


def covering_prefixes(points: DataFrame, prefixes: DataFrame, blocks: int) -> DataFrame:
    """Add to each point (`key`, `salt` and others) the array `covering` of all prefixes of its key, shortest first.

    `prefixes` has distinct non-null strings `key`.
    """
    def sweep(rows: DataFrame, around: Column) -> DataFrame:
        order = Window.partitionBy("block").orderBy("key", F.col("begins").desc())
        latest = F.last(F.when(F.col("begins"), around), True).over(order.rowsBetween(Window.unboundedPreceding, 0))
        open_here = F.filter(F.coalesce(latest, F.array().cast("array<string>")),
                             lambda prefix: F.col("key").startswith(prefix))
        return rows.withColumn("covering", open_here)

    # A prefix's own stack: every shorter prefix of its key that is itself in the table.
    inner = (prefixes.select("key", F.explode(F.transform(F.sequence(F.lit(1), F.length("key")),
                                                          lambda n: F.substring(F.col("key"), F.lit(1), n))).alias("part"))
             .join(prefixes.select(F.col("key").alias("part")), "part")
             .groupBy("key").agg(F.sort_array(F.collect_list("part")).alias("stack")))
    begun = inner.select("key", "stack", F.lit(True).alias("begins"),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = points.withColumn("begins", F.lit(False)).withColumn("block", F.pmod("salt", F.lit(blocks)).cast("int"))
    both = asked.unionByName(begun, allowMissingColumns=True)
    return sweep(both, F.col("stack")).filter(~F.col("begins")).drop("begins", "block", "stack")


def judge(urls: DataFrame, rules: DataFrame, url: str = "url", blocks: int | None = None) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every row of `urls`.

    `rules` has columns host, path and action. Of the rules that cover an address the longest (host and path together)
    decides, and of equally long ones the one with the longer host; for a rule given twice, `block` wins. An address
    without a rule is allowed and its `rule` is null. A null address has an empty host and path. Rules with a null part
    are ignored. Rows are kept one for one, repeated ones too. `rule`, `verdict`, `host` and `path` replace columns of
    these names.
    """
    blocks = blocks or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rules = (rules.dropna(subset=["host", "path", "action"])
             .groupBy("host", "path").agg(F.max("action").alias("action"))
             .select(reversed_host(F.col("host")).alias("host_key"), F.concat("host", "path").alias("name"),
                     F.length("host").alias("host_length"), "path", "action"))
    rows = urls.select(F.struct(*[F.col(f"`{c}`") for c in urls.columns if c not in ("host", "path", "rule", "verdict")])
                       .alias("row"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"),
                       F.monotonically_increasing_id().alias("id"))
    keyed = rows.withColumn("key", reversed_host(F.col("host"))).withColumn("salt", F.xxhash64("id"))
    hosts = covering_prefixes(keyed, rules.select(F.col("host_key").alias("key")).distinct(), blocks)
    ruled = hosts.select("row", "host", "path", "id", "salt", F.explode_outer("covering").alias("host_key"))
    ruled = ruled.withColumn("key", F.concat("host_key", F.lit(" "), "path"))
    full = rules.withColumn("key", F.concat("host_key", F.lit(" "), "path"))
    paths = covering_prefixes(ruled, full.select("key").distinct(), blocks)
    # Only the longest path under each ruled host can win.
    longest = paths.withColumn("key", F.element_at(F.when(F.size("covering") > 0, F.col("covering")), -1))
    matched = longest.join(full.select("key", "name", "host_length", "action"), "key", "left")
    best = F.max(F.when(F.col("name").isNotNull(), F.struct(F.length("name").alias("length"), "host_length", "name",
                                                            "action"))).alias("best")
    return (matched.groupBy("id").agg(F.first("row").alias("row"), F.first("host").alias("host"),
                                      F.first("path").alias("path"), best)
            .select("row.*", "host", "path", F.col("best.name").alias("rule"),
                    F.coalesce("best.action", F.lit(DEFAULT_VERDICT)).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the address of every stored page by the example rules."""
    rules = spark.createDataFrame(EXAMPLE_RULES, "host string, path string, action string")
    judged = judge(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")
