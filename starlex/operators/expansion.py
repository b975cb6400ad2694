"""Word list expansion by traversal of the nearest-neighbour graph."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starlex.operators.neighbours import to_points, searcher
from starlex.runtime import new_temp_path

_VISITED_SCHEMA = "probe string, word string, reached_from string"


def expand_words(
    vectors: DataFrame, seed_words: Sequence[str], places: int = 5
) -> DataFrame:
    """Find every word reachable from each seed word in the nearest-neighbour graph.

    Runs a breadth-first search from all seed words at once. Each hop finds the neighbours of the frontier only and
    writes them to Parquet, so the query plan does not grow with the depth and results survive executor loss.
    ``reached_from`` is the word's predecessor in the previous hop, with ties broken by code point order.
    """
    spark = vectors.sparkSession
    points = to_points(vectors, "word")
    search = searcher(points, places)
    visited_path = new_temp_path(spark, "expansion")
    next_frontier = points.filter(col("key").isin(*seed_words)).select(
        "key", "key", lit(None).cast("string")
    )
    next_frontier = next_frontier.toDF("probe", "word", "reached_from")
    for hops in count():
        observation = Observation()
        next_frontier.observe(observation, F.count("*").alias("words")).write.parquet(
            f"{visited_path}/hops={hops}"
        )
        visited = spark.read.schema(f"{_VISITED_SCHEMA}, hops int").parquet(
            visited_path
        )
        if not observation.get["words"]:
            return visited.select("probe", "word", "hops", "reached_from")
        frontier = visited.filter(col("hops") == hops)
        edges = search(
            points.join(frontier.select(col("word").alias("key")), "key", "left_semi")
        )
        next_frontier = (
            frontier.join(edges.withColumnRenamed("query", "word"), "word")
            .groupBy("probe", "neighbour")
            .agg(F.min("word").alias("reached_from"))
            .withColumnRenamed("neighbour", "word")
            .join(visited, ["probe", "word"], "left_anti")
        )
