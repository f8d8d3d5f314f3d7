"""Movies that users have not rated and would probably rate highest.

A rating is predicted as the mean of all ratings, plus how much the user and
the movie usually differ from it, plus how well the user's learned tastes fit
the movie's learned traits.  The search for a user's best movies goes through
the catalog by falling promise, and stops where no movie can reach the top.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.numbering import ranked
from reelhouse.operators.windows import top_k_per_group
from reelhouse.plans.analysis import latest_rating_per_pair
from reelhouse.session import stored
from reelhouse.sources.warehouse import Warehouse

#: Ratings that count: half to five stars.
STARS = [i / 2 for i in range(1, 11)]
#: Tastes and traits, turns of learning them, and how strongly they are held near 0.
FACTORS, TURNS, HOLD = 8, 6, 0.2
#: Ratings at the mean that every movie and user starts with.
MOVIE_DOUBT, USER_DOUBT = 10, 5
#: Movies that tasks hold in memory, movies and users that are compared at once.
CATALOG, TILE, GROUP = 2_000_000, 1024, 512
#: Users are compared together whose tastes differ in size by less than this factor; smaller sizes than the second count as that.
STEP, SMALLEST = 1.2, 0.01


class PoorPredictions(RuntimeError):
    """Raised when held-out ratings are predicted worse than allowed."""


@dataclass
class RatingModel:
    """The mean, and for each user and movie (id, bias, factors)."""

    mean: float
    users: DataFrame
    movies: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` (user_id, movie_id, ...) with predicted_rating; the unknown side of a pair counts as average."""
        both = pairs.join(self.users.toDF("user_id", "_user", "_tastes"), "user_id", "left").join(self.movies.toDF("movie_id", "_movie", "_traits"), "movie_id", "left")
        fit = F.aggregate(F.zip_with("_tastes", "_traits", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda s, x: s + x)
        raw = F.lit(self.mean) + sum(F.coalesce(part, F.lit(0.0)) for part in (F.col("_user"), F.col("_movie"), fit))
        return both.withColumn("predicted_rating", F.greatest(F.lit(STARS[0]), F.least(F.lit(STARS[-1]), raw))).drop("_user", "_tastes", "_movie", "_traits")


def learn_ratings(ratings: DataFrame) -> RatingModel:
    """A model of stored ratings (user_id, movie_id, rating)."""
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    rest = ratings.withColumn("rest", F.col("rating") - mean)
    biases = {}
    for key, doubt in (("movie_id", MOVIE_DOUBT), ("user_id", USER_DOUBT)):
        found = stored(rest.groupBy(key).agg((F.sum("rest") / (F.count("*") + doubt)).alias("bias")), "biases")
        # The factors are learned for small whole numbers instead of ids.
        biases[key] = stored(ranked(found, [F.col(key)], f"{key}_number").withColumn(f"{key}_number", F.col(f"{key}_number").cast("int")), "biases")
        rest = rest.join(biases[key], key).withColumn("rest", F.col("rest") - F.col("bias")).drop("bias")
    if not biases["user_id"].isEmpty():
        als = ALS(rank=FACTORS, maxIter=TURNS, regParam=HOLD, seed=1, userCol="user_id_number", itemCol="movie_id_number", ratingCol="rest")
        model = als.fit(stored(rest.select("user_id_number", "movie_id_number", F.col("rest").cast("float")), "rests"))
        learned = {"user_id": model.userFactors, "movie_id": model.itemFactors}
        side = lambda key: biases[key].join(learned[key].toDF(f"{key}_number", "factors"), f"{key}_number").select(key, "bias", "factors")
    else:
        side = lambda key: biases[key].select(key, "bias", F.array().cast("array<float>").alias("factors"))
    return RatingModel(mean, stored(side("user_id"), "users"), stored(side("movie_id"), "movies"))


class Catalog:
    """Movies in ascending order of ids, and the order in which they can be best for users."""

    def __init__(self, ids: np.ndarray, bias: np.ndarray, traits: np.ndarray):
        self.ids, self.bias, self.traits = ids, bias, traits
        self.level = None

    def by_promise(self, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For tastes of one level of size: the movies from the most promising down, their promises, and each movie's place.

        A promise is what the movie adds to a prediction at most.  The last
        level is kept, as users come in the order of theirs.
        """
        if self.level != level:
            promise = self.bias + np.linalg.norm(self.traits, axis=1).astype(float) * STEP ** level
            order = np.argsort(-promise)
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            self.level, self.found = level, (order, promise[order], place)
        return self.found


def best_movies(users: pd.DataFrame, movies: pd.DataFrame | Catalog, mean: float, k: int) -> pd.DataFrame:
    """(user_id, movie_id, predicted_rating): the ``k`` best movies for each user outside their ``rated`` ones.

    ``movies`` are sorted by id.  No movie is looked at whose bias and size of
    traits cannot bring it to the top of a user with tastes of similar size.
    """
    if isinstance(movies, pd.DataFrame):
        movies = Catalog(movies["movie_id"].to_numpy(), movies["bias"].to_numpy(), np.stack(movies["factors"].to_numpy()))
    tastes = np.stack(users["factors"].to_numpy()).astype(float)
    levels = np.ceil(np.log(np.maximum(np.linalg.norm(tastes, axis=1), SMALLEST)) / np.log(STEP)).astype(int)
    found = []
    for level in np.unique(levels):
        alike = np.flatnonzero(levels == level)
        for at in range(0, len(alike), GROUP):
            some = alike[at:at + GROUP]
            found.append(_best_of_level(users.iloc[some], tastes[some], movies, int(level), mean, k))
    return pd.concat(found, ignore_index=True)


def _best_of_level(users: pd.DataFrame, tastes: np.ndarray, movies: Catalog, level: int, mean: float, k: int) -> pd.DataFrame:
    """The best movies of users with tastes of one level of size."""
    ids, (order, promise, place) = movies.ids, movies.by_promise(level)
    # Where in the order each user's rated movies are.
    rated = [np.asarray(r, np.int64) for r in users["rated"]]
    owner, theirs = np.repeat(np.arange(len(users)), [len(r) for r in rated]), np.concatenate(rated)
    at = np.minimum(np.searchsorted(ids, theirs), len(ids) - 1)
    owner, spot = owner[ids[at] == theirs], place[at[ids[at] == theirs]]
    by_spot = np.argsort(spot, kind="stable")
    owner, spot = owner[by_spot], spot[by_spot]
    base, top, found = mean + users["bias"].to_numpy()[:, None], np.full((len(users), k), -np.inf), []
    stars = lambda raw: np.clip(raw, STARS[0], STARS[-1])
    for start in range(0, len(ids), TILE):
        # Users leave the search once no further movie can reach their top.
        left = np.flatnonzero(stars(base[:, 0] + promise[start]) >= top.min(axis=1))
        if not len(left):
            break
        here = order[start:start + TILE]
        scores = stars(base[left] + movies.bias[here] + tastes[left] @ movies.traits[here].astype(float).T)
        first, last = np.searchsorted(spot, (start, start + TILE))
        row = np.full(len(users), -1)
        row[left] = np.arange(len(left))
        row, column = row[owner[first:last]], spot[first:last] - start
        scores[row[row >= 0], column[row >= 0]] = -np.inf
        user, movie = np.nonzero((scores >= top[left].min(axis=1)[:, None]) & (scores > -np.inf))
        top[left] = np.partition(np.concatenate([top[left], scores], axis=1), -k, axis=1)[:, -k:]
        good = scores[user, movie] >= top[left].min(axis=1)[user]
        user, movie = user[good], movie[good]
        found.append((left[user], ids[here[movie]], scores[user, movie]))
    user, movie, score = map(np.concatenate, zip(*found))
    order = np.lexsort((movie, -score, user))
    user, movie, score = user[order], movie[order], score[order]
    first = np.searchsorted(user, user)
    best = np.arange(len(user)) - first < k
    return pd.DataFrame({"user_id": users["user_id"].to_numpy()[user[best]], "movie_id": movie[best], "predicted_rating": score[best]})


def recommend(model: RatingModel, ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, rank, movie_id, predicted_rating) for the users of a model; movies of ``ratings`` rows are not repeated.

    The catalog is handed to the tasks in parts of bounded size, and the best
    movies of all parts are compared at the end.
    """
    rated = ratings.where("user_id is not null and movie_id is not null").groupBy("user_id").agg(F.collect_set("movie_id").alias("rated"))
    size = F.aggregate("factors", F.lit(0.0), lambda total, x: total + x * x)
    users = stored(model.users.join(rated, "user_id").sortWithinPartitions(size), "users")
    candidates = stored(model.movies.join(movies.select("movie_id"), "movie_id", "left_semi"), "candidates")
    parts = -(-candidates.count() // CATALOG)
    schema, found = "user_id long, movie_id long, predicted_rating double", None
    for part in range(parts):
        some = candidates.where(F.pmod(F.xxhash64("movie_id"), F.lit(parts)) == part).toArrow().sort_by("movie_id")
        if not some.num_rows:
            continue
        traits = some["factors"].combine_chunks().flatten().to_numpy()
        catalog = Catalog(some["movie_id"].to_numpy(), some["bias"].to_numpy(), traits.reshape(some.num_rows, -1))
        shared, mean = ratings.sparkSession.sparkContext.broadcast(catalog), model.mean

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    yield best_movies(batch, shared.value, mean, k)

        best = users.mapInPandas(search, schema)
        found = best if found is None else found.union(best)
    if found is None:
        found = ratings.sparkSession.createDataFrame([], schema)
    order = [F.desc("predicted_rating"), F.col("movie_id").asc()]
    return top_k_per_group(found, ["user_id"], order, k).select("user_id", "rank", "movie_id", "predicted_rating")


def movie_recommendations(ratings: DataFrame, movies: DataFrame, warehouse: Warehouse, allowed: float = 1.1) -> DataFrame:
    """The ten best unrated movies of every user, from a model that has proved itself.

    The latest rating of each user with two or more is predicted from all
    others first.  If the error is more than ``allowed`` times that of always
    answering the mean, ``PoorPredictions`` is raised.  The predictions, both
    errors, and the final model, learned from all ratings, are kept as standing
    tables of the warehouse.
    """
    usable = stored(latest_rating_per_pair(ratings).where(F.col("rating").isin(STARS)), "usable")
    newest = Window.partitionBy("user_id").orderBy(F.col("rating_time").desc_nulls_last(), F.desc("movie_id"))
    marked = usable.withColumn("_place", F.row_number().over(newest)).withColumn("_all", F.count("*").over(Window.partitionBy("user_id")))
    marked = stored(marked.select("user_id", "movie_id", "rating", ((F.col("_place") == 1) & (F.col("_all") > 1)).alias("held_out")), "marked")
    rest = learn_ratings(marked.where("not held_out"))
    draft = warehouse.standing()
    tested = draft.replace(
        "dwt", "held_out_ratings", rest.predict(marked.where("held_out").drop("held_out")).withColumn("mean_rating", F.lit(rest.mean)), "Latest ratings, predicted from all others",
        {"movie_id": "Movie", "user_id": "User", "rating": "What the user gave", "predicted_rating": "What the model expected", "mean_rating": "Mean of the ratings that it learned from"},
    )
    error = lambda guess: F.coalesce(F.sqrt(F.avg(F.pow(F.col("rating") - F.col(guess), 2))), F.lit(0.0))
    quality = draft.replace(
        "dwt", "rating_model_quality", tested.agg(F.count("*").alias("ratings"), error("predicted_rating").alias("error"), error("mean_rating").alias("mean_error")),
        "How well held-out ratings are predicted", {"ratings": "Ratings held out", "error": "Root-mean-square error of the model", "mean_error": "That of always answering the mean"},
    ).first()
    if quality["error"] > allowed * quality["mean_error"]:
        warehouse.keep(draft)
        raise PoorPredictions(f"the error is {quality['error']:.3f}, and {quality['mean_error']:.3f} for the mean")
    model = learn_ratings(usable)
    notes = {"bias": "Usual difference from the mean", "factors": "What is learned about tastes and traits"}
    draft.replace("dwt", "rating_model_users", model.users, "What the rating model knows of users", {"user_id": "User", **notes})
    draft.replace("dwt", "rating_model_movies", model.movies, "What the rating model knows of movies", {"movie_id": "Movie", **notes})
    warehouse.keep(draft)
    return recommend(model, ratings, movies)
