"""Data profiling for the stored splits, using exact counts or mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from starlex.functions.columns import (
    SPLITS,
    in_split,
    has_valid_rating,
    sequence_length,
    words,
)
from starlex.operators.rows import get_top_n_per_key
from starlex.runtime import checkpoint

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
# With this many counters, the error of a frequent-items sketch is below 0.025% of the token count.
_MAX_TRACKED_WORDS = 10_000
# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_NUM_MERGE_GROUPS = 256


def summarize_splits(reviews: DataFrame) -> DataFrame:
    """Count reviews and tokens per split and rating, including empty groups, along with per-rating totals.

    Duplicate reviews count once. Deduplication runs after tokens are counted to avoid shuffling the text.
    """

    def aggregate_split(split: str) -> Column:
        review_count = count_if(in_split(split))
        token_count = F.sum(when(in_split(split), col("tokens")).otherwise(0))
        return struct(
            lit(split).alias("split"),
            review_count.alias("reviews"),
            token_count.alias("tokens"),
        )

    return (
        reviews.select(
            "review_id", "split", "star_rating", array_size(words()).alias("tokens")
        )
        .distinct()
        .groupBy("star_rating")
        .agg(
            array(*map(aggregate_split, SPLITS)).alias("splits"),
            count("*").alias("rating_reviews"),
            F.sum("tokens").alias("rating_tokens"),
        )
        .select("star_rating", "rating_reviews", "rating_tokens", inline("splits"))
        .select(
            "split",
            "star_rating",
            "reviews",
            "tokens",
            "rating_reviews",
            "rating_tokens",
        )
    )


def compute_rating_balance(reviews: DataFrame) -> DataFrame:
    """Compute each rating's share of its split, along with review length statistics in words."""
    rating_stats = (
        reviews.withColumn("length", array_size(words()))
        .groupBy("split", "star_rating")
        .agg(
            count("*").alias("reviews"),
            count_if(col("length") == 0).alias("empty_reviews"),
            avg("length").alias("mean_length"),
            F.max("length").alias("max_length"),
        )
    )
    share = (col("reviews") / F.sum("reviews").over(Window.partitionBy("split"))).alias(
        "share"
    )
    return rating_stats.select(
        "split",
        "star_rating",
        "reviews",
        share,
        "empty_reviews",
        "mean_length",
        "max_length",
    )


def estimate_vocabulary_size(reviews: DataFrame) -> DataFrame:
    """Compute the exact token count and the approximate distinct word count, per split and ``overall``."""
    aggregates = (
        coalesce(F.sum("tokens"), lit(0)).alias("tokens"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_words"),
    )
    sketches = checkpoint(
        reviews.select("split", explode_outer(words()).alias("word"))
        .withColumn("lot", _merge_group_id())
        .groupBy("split", "lot")
        .agg(
            count("word").alias("tokens"),
            hll_sketch_agg("word", _HLL_PRECISION_BITS).alias("sketch"),
        )
    )
    by_split = (
        sketches.groupBy("split")
        .agg(*aggregates)
        .select(lit(False).alias("overall"), "*")
    )
    return by_split.union(sketches.agg(*aggregates).select(lit(True), lit("all"), "*"))


def estimate_frequent_words(reviews: DataFrame, places: int) -> DataFrame:
    """Find the most frequent words for each rating, with counts estimated from fixed-size sketches.

    A sketch evicts words that are too rare to distinguish. Ratings left with fewer than ``places`` words fall
    back to exact counts.
    """
    tokens = reviews.filter(has_valid_rating()).select(
        "star_rating", explode(words()).alias("word")
    )
    sketch = expr(f"approx_top_k_accumulate(word, {_MAX_TRACKED_WORDS})")
    # Extract every tracked word, so that ties at the cutoff are broken by word rather than by the sketch.
    tracked_words = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_WORDS}), {_MAX_TRACKED_WORDS})"
    )
    estimates = checkpoint(
        tokens.withColumn("lot", _merge_group_id())
        .groupBy("star_rating", "lot")
        .agg(count("*").alias("tokens"), sketch.alias("sketch"))
        .groupBy("star_rating")
        .agg(F.sum("tokens").alias("tokens"), tracked_words.alias("listed"))
    )
    needs_exact_count = array_size("listed") < places
    counts = estimates.filter(~needs_exact_count).select(
        "star_rating", "tokens", inline("listed").alias("word", "estimate")
    )
    if not estimates.filter(needs_exact_count).isEmpty():
        fallback_tokens = tokens.join(
            broadcast(estimates.filter(needs_exact_count).drop("listed")), "star_rating"
        )
        counts = counts.union(
            fallback_tokens.groupBy("star_rating", "tokens", "word").count()
        )
    ranked = get_top_n_per_key(
        counts, ["star_rating"], [desc("estimate"), "word"], places
    )
    return ranked.select("star_rating", "place", "word", "estimate", "tokens")


def compute_length_quantiles(reviews: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute sequence length percentiles for each split.

    Lengths have low cardinality, so their histogram is both exact and smaller than a quantile sketch.
    """
    split_window = Window.partitionBy("split")
    return (
        reviews.groupBy("split", sequence_length().alias("length"))
        .count()
        .withColumns(
            {
                "reviews": F.sum("count").over(split_window),
                "reached": F.sum("count").over(split_window.orderBy("length")),
            }
        )
        .withColumn("pct", explode(lit(list(percents))))
        .filter(100 * col("reached") >= col("pct") * col("reviews"))
        .groupBy("split", "pct", "reviews")
        .agg(F.min("length").alias("review_length"))
    )


def _merge_group_id() -> Column:
    return spark_partition_id() % _NUM_MERGE_GROUPS
