"""Allow and block rules for URLs, applied by a sort-merge range join.

Hosts are written backwards, so that a rule's host is a prefix of every host
it covers and its subdomains form one interval.  Rules and URLs are sorted
together; a sweep through the sorted rows keeps the stack of rule hosts whose
interval is open, and each URL looks only at that stack.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import table
from reelhouse.session import stored

RULES = "host string, path string, verdict string"


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row for each page: page_id, host, path, rule, verdict.

    A rule (host, path, verdict) fits its host and all subdomains if the URL's
    path starts with the rule's; of several that fit the longest wins, and of
    equally long ones that with the longer host.  Without one the verdict is
    ``default`` and the rule null.  The host is what follows ``://`` up to
    ``/``, ``?``, ``#`` or the end, A-Z in lower case; a null URL, or one
    without ``://``, has an empty host and path.  Rules with a null host, path
    or verdict are ignored.
    """
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    urls = pages.select("page_id", F.translate(rest, upper, lower).alias("host"), path.alias("path"), F.lit(None).cast("string").alias("verdict"))
    rules = rules.select("host", "path", "verdict").dropna()
    rows = urls.withColumn("is_url", F.lit(1)).union(rules.select(F.lit(None).cast("long"), F.translate("host", upper, lower), "path", "verdict", F.lit(0)))
    # The closing dot keeps "example.com" from covering "myexample.com".
    rows = rows.withColumn("key", F.concat(F.reverse("host"), F.lit(".")))
    order = "key", "is_url", "path", "page_id"
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "urls")
    rows = rows.union(_open_at_start(rows)).repartitionByRange(parts, "part").sortWithinPartitions("part", *order)

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, stack = None, []
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if row.part != part:
                    part, stack = row.part, []
                while stack and not row.key.startswith(stack[-1][0]):
                    stack.pop()
                if not row.is_url:
                    if not stack or stack[-1][0] != row.key:
                        stack.append((row.key, []))
                    stack[-1][1].append((row.host, row.path, row.verdict))
                    continue
                fits = [rule for _, held in stack for rule in held if row.path.startswith(rule[1])]
                host, path, verdict = max(fits, key=lambda r: (len(r[0]) + len(r[1]), len(r[0]), r[2]), default=(None, None, default))
                found.append((row.page_id, row.host, row.path, None if host is None else host + path, verdict))
            yield pd.DataFrame(found, columns=["page_id", "host", "path", "rule", "verdict"]).astype({"page_id": "Int64"})

    return rows.mapInPandas(sweep, "page_id long, host string, path string, rule string, verdict string")


def _open_at_start(rows: DataFrame) -> DataFrame:
    """Rules of earlier parts whose interval is still open where a part starts.

    Their keys are prefixes of the part's first key, so they are looked up by
    these prefixes.
    """
    first = rows.groupBy("part").agg(F.min("key").alias("first"))
    prefix = F.explode(F.transform(F.sequence(F.lit(1), F.length("first")), lambda n: F.substring("first", 1, n)))
    starts = first.select(F.col("part").alias("at"), prefix.alias("key")).where("endswith(key, '.')")
    earlier = rows.where("is_url = 0").join(starts, "key").where("part < at")
    return earlier.withColumn("part", F.col("at")).select(*rows.columns)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL under the crawl's host and path rules."""
    rules = spark.createDataFrame([
        ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
        ("net", "/es/", "block"), ("net", "/fr/", "block"),
    ], RULES)
    return judge_urls(table(spark, folder, "pages"), rules)
