"""What goes together: movies by their raters, and tags by their movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import normal_tag
from reelhouse.operators.itemsets import companions
from reelhouse.operators.overlaps import closest
from reelhouse.operators.windows import top_k_per_group
from reelhouse.session import stored


def similar_movies(ratings: DataFrame, movies: DataFrame, min_common: int = 5, k: int = 10) -> DataFrame:
    """Per catalog movie, the ``k`` others whose raters overlap most with its own.

    Similarity is the cosine of the two sets of raters.  Movies with fewer
    raters than a pair must share are left out before any pairs are made.
    """
    rated = ratings.where("user_id is not null").join(movies.select("movie_id"), "movie_id", "left_semi").select("user_id", "movie_id").distinct()
    rated = stored(rated, "rated")
    raters = stored(rated.groupBy("movie_id").agg(F.count("*").alias("raters")).where(F.col("raters") >= min_common), "raters")
    both = closest(stored(rated.join(raters, "movie_id", "left_semi"), "rated"), "user_id", "movie_id", min_common, k)
    both = both.toDF("movie_id", "similar_movie_id", "common_raters")
    both = both.join(raters, "movie_id").join(raters.toDF("similar_movie_id", "their_raters"), "similar_movie_id")
    # For one movie the order is that of common * common / their_raters.  Its whole part and the rest are exact, so ties are ties.
    square = F.col("common_raters") * F.col("common_raters")
    order = [F.floor(square / F.col("their_raters")).desc(), (square % F.col("their_raters") / F.col("their_raters")).desc(), F.col("similar_movie_id").asc()]
    best = top_k_per_group(both, ["movie_id"], order, k)
    similarity = F.col("common_raters") / F.sqrt(F.col("raters").cast("double") * F.col("their_raters"))
    return best.select("movie_id", "rank", "similar_movie_id", "common_raters", similarity.alias("similarity"))


def tag_suggestions(tags: DataFrame, min_percent: float = 2.0, min_movies: int = 3) -> DataFrame:
    """For each frequent set of tags, every tag as a suggestion to those who gave the others.

    A set is frequent if at least ``min_movies`` movies and ``min_percent`` of
    all tagged movies have all of its tags, in their normal form.
    """
    exact = tags.where("movie_id is not null and tag is not null").select("movie_id", "tag").distinct()
    used = stored(exact.select("movie_id", normal_tag("tag").alias("tag")).where("tag is not null").distinct(), "tags")
    total = used.select("movie_id").distinct().count()
    least = max(float(min_movies), min_percent * total / 100)
    frequent = used.groupBy("tag").agg(F.count("*").alias("movies")).where(F.col("movies") >= least)
    # One row with the frequent tags, the most frequent first; from here on each tag is its place there.
    names = stored(frequent.agg(F.sort_array(F.collect_list(F.struct("movies", "tag")), asc=False).alias("names")), "frequent")
    places = names.select(F.posexplode("names").alias("place", "name")).select("place", "name.tag")
    baskets = used.join(places, "tag").groupBy("movie_id").agg(F.collect_list("place").alias("items"))
    found = companions(baskets, names.select(F.size("names")).first()[0], least).crossJoin(F.broadcast(names))
    given = F.array_sort(F.transform("given", lambda place: F.get("names", place)["tag"]))
    suggested = F.get("names", F.col("other"))
    confidence = F.col("both") / F.col("alone")
    lift = confidence * total / suggested["movies"]
    return found.select(given.alias("given"), suggested["tag"].alias("suggested"), F.col("both").alias("movies"), confidence.alias("confidence"), lift.alias("lift"))
