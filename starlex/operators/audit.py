"""Co-occurrence audit that distinguishes trained word vectors from random ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
    try_divide,
)

from starlex.functions.columns import TOKENS_COLUMN
from starlex.operators.neighbours import find_exact_neighbours, to_points
from starlex.operators.rows import salted_join_by_count
from starlex.runtime import ScratchSpace, materialize, repartition_if_small

# Two words are related if they co-occur in at least this many reviews, with at least this lift over chance.
_MIN_SHARED_REVIEWS = 3
_MIN_LIFT = 2


def audit_word_vectors(vectors: DataFrame, reviews: DataFrame, k: int = 5) -> DataFrame:
    """Measure how often each word co-occurs in reviews with its ``k`` nearest neighbours.

    Returns one row per word that has a nonzero vector and appears in a review. ``reviews`` is its document frequency,
    ``shared_reviews`` lists its co-occurrence count with each neighbour in rank order, and ``related`` counts its
    related neighbours. ``model_share`` is the overall fraction of related neighbours, near zero for random vectors.

    Co-occurrence is counted only between a word and its own neighbours, so the cost is linear in the number of tokens.
    """
    review_words = repartition_if_small(reviews).select(
        "review_id", explode(array_distinct(TOKENS_COLUMN)).alias("word")
    )
    with ScratchSpace(reviews.sparkSession) as scratch:
        points = to_points(vectors, "word").withColumnRenamed("key", "word")
        words = scratch.store(points.join(review_words.groupBy("word").count(), "word"))
        doc_freqs = words.select("word", "count")
        pairs = find_exact_neighbours(to_points(words, "word"), k).toDF(
            "word", "place", "neighbour", "cosine"
        )
        pairs = scratch.store(
            pairs.join(doc_freqs, "word").join(
                doc_freqs.toDF("neighbour", "neighbour_count"), "neighbour"
            )
        )

        neighbour_lists = scratch.store(
            pairs.groupBy("word", "count").agg(
                collect_list("neighbour").alias("neighbours")
            )
        )
        candidates = salted_join_by_count(
            review_words, neighbour_lists, ["word"], ["review_id"]
        )
        candidates = candidates.select(
            "review_id", "word", explode("neighbours").alias("neighbour")
        )
        cooccurrences = candidates.join(
            review_words.toDF("review_id", "neighbour"),
            ["review_id", "neighbour"],
            "left_semi",
        )
        cooccurrences = cooccurrences.groupBy("word", "neighbour").agg(
            count("*").alias("shared")
        )

        shared_count = col("shared").cast("decimal(19, 0)")
        doc_freq = col("count").cast("decimal(19, 0)")
        meets_min_lift = shared_count * reviews.count() >= doc_freq * (
            _MIN_LIFT * col("neighbour_count")
        )
        neighbour_stats = pairs.join(
            cooccurrences, ["word", "neighbour"], "left"
        ).fillna({"shared": 0})
        neighbour_stats = neighbour_stats.groupBy("word").agg(
            sort_array(collect_list(struct("place", "shared")))["shared"].alias(
                "shared"
            ),
            count_if((shared_count >= _MIN_SHARED_REVIEWS) & meets_min_lift)
            .cast("int")
            .alias("related"),
        )
        audit = materialize(
            doc_freqs.join(neighbour_stats, "word", "left").select(
                "word",
                col("count").alias("reviews"),
                coalesce("shared", array()).alias("shared_reviews"),
                coalesce("related", lit(0)).alias("related"),
            )
        )
    model_share = audit.agg(
        try_divide(F.sum("related"), F.sum(array_size("shared_reviews")))
    ).first()[0]
    return audit.withColumn("model_share", lit(model_share).cast("double"))
