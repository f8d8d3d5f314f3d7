"""reelhouse: a layered movie rating and tagging warehouse on Spark.

Raw deliveries of ratings, tags, movies and links are typed into fact and
dimension tables, summarised per movie, user and year, rolled up into
all-time profiles and projected into six dashboard reports that can be
published to a relational database over JDBC.  Every step is a DataFrame
plan, so Catalyst prunes columns, pushes filters and picks join strategies.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
