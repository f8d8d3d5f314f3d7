"""Groups of users who rate the same movies alike on the same days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.components import components
from reelhouse.operators.pairs import larger_within
from reelhouse.session import stored


def partner_pairs(ratings: DataFrame, min_movies: int) -> DataFrame:
    """(low, high) for users who gave at least ``min_movies`` movies the same rating on the same UTC day.

    All that a user shares with larger ids meets in one place, as arrays, and is
    counted there.
    """
    day = F.floor(F.col("rating_time") / 86400).alias("day")
    acts = stored(ratings.select("user_id", "movie_id", "rating", day).distinct(), "acts")
    met = larger_within(acts, ["movie_id", "rating", "day"], "user_id").select("low", "movie_id", "others").repartition("low")
    shared = met.select("low", "movie_id", F.explode("others").alias("high")).distinct()
    return shared.groupBy("low", "high").agg(F.count("*").alias("_movies")).where(F.col("_movies") >= min_movies).select("low", "high")


def levels(links: DataFrame) -> DataFrame:
    """(user_id, level) for the users of ``links`` (user_id, partner), which hold both directions.

    The level is the largest k for which some set of users gives each member k
    partners inside.  Everyone starts with the number of partners and takes
    the largest k for which k partners are at k or more, until nobody changes.
    """
    level = stored(links.groupBy("user_id").agg(F.count("*").alias("level")), "levels")
    while True:
        around = links.join(level.toDF("partner", "theirs"), "partner").groupBy("user_id", "theirs").agg(F.count("*").alias("n"))
        above = F.sum("n").over(Window.partitionBy("user_id").orderBy(F.desc("theirs")))
        now = around.withColumn("level", F.least("theirs", above)).groupBy("user_id").agg(F.max("level").alias("level"))
        now = stored(now, "levels")
        if now.agg(F.sum("level")).first() == level.agg(F.sum("level")).first():
            return now
        level = now


def coordinated_raters(ratings: DataFrame, min_movies: int = 3) -> DataFrame:
    """Per user with a partner: partners, level, and the group of users linked at that level or above.

    ``ratings`` are usable ones.  Groups grow from the highest level down:
    those of one level join up what the levels above have found.
    """
    pairs = stored(partner_pairs(ratings, min_movies), "partners")
    links = stored(pairs.union(pairs.select("high", "low")).toDF("user_id", "partner"), "links")
    level = levels(links)
    edges = pairs.join(level.toDF("low", "_low"), "low").join(level.toDF("high", "_high"), "high")
    edges = stored(edges.select("low", "high", F.least("_low", "_high").alias("level")), "edges")
    groups, found = level.select("user_id", F.col("user_id").alias("group_id")), []
    # There are no more levels than the largest, which is below the root of twice the links.
    for row in level.select("level").distinct().orderBy(F.desc("level")).collect():
        here = edges.where(F.col("level") == row["level"])
        ends = here.join(groups.toDF("low", "a"), "low").join(groups.toDF("high", "b"), "high").select("a", "b")
        roots = components(ends).toDF("group_id", "root")
        groups = stored(groups.join(roots, "group_id", "left").select("user_id", F.coalesce("root", "group_id").alias("group_id")), "groups")
        inside = edges.where(F.col("level") >= row["level"]).join(groups.withColumnRenamed("user_id", "low"), "low").groupBy("group_id").agg(F.count("*").alias("group_pairs"))
        members = groups.join(level.where(F.col("level") >= row["level"]), "user_id")
        sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
        found.append(stored(members.where(F.col("level") == row["level"]).join(sizes, "group_id").join(inside, "group_id"), "found"))
    if not found:
        return ratings.sparkSession.createDataFrame([], "user_id long, partners long, level int, group_id long, group_size long, group_pairs long")
    grouped = found[0]
    for more in found[1:]:
        grouped = grouped.unionByName(more)
    partners = links.groupBy("user_id").agg(F.count("*").alias("partners"))
    return grouped.join(partners, "user_id").select("user_id", "partners", F.col("level").cast("int").alias("level"), "group_id", "group_size", "group_pairs")
