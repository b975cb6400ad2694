"""Deterministic splits and samples, based on the seed and ``review_id`` and independent of row order."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, when

from starlex.functions.columns import SPLITS, has_valid_rating
from starlex.functions.draws import random_long, uniform
from starlex.settings import SampleSettings, SplitSettings

Stratum = tuple
StratumSizes = Mapping[Stratum, int]

# Each pass of the cutoff search buckets the random values by this many additional leading bits.
_BITS_PER_STEP = 12


def assign_splits(
    reviews: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add a ``split`` column. Duplicates of a review share a split, and assignment is independent of other reviews."""
    train_end, validation_end, total = accumulate(settings.weights)
    train, validation, test = SPLITS
    random_value = uniform("review_id", settings.seed)
    split = (
        when(random_value < train_end / total, train)
        .when(random_value < validation_end / total, validation)
        .otherwise(test)
    )
    return reviews.withColumn("split", split)


def allocate_proportional_quotas(
    sizes: StratumSizes, fraction: float
) -> dict[Stratum, int]:
    """Allocate ``floor(fraction * total)`` rows by the largest-remainder method. Ties go to the lower stratum."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    total = sum(sizes.values())
    sample_size = int(Fraction(str(fraction)) * total)
    quotas = {stratum: sample_size * size // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda stratum: (-(sample_size * sizes[stratum] % total), stratum)
    )
    for stratum in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def stratified_sample(
    reviews: DataFrame,
    fraction: float = SampleSettings.fraction,
    seed: int = SampleSettings.seed,
) -> DataFrame:
    """Sample an exact ``fraction`` of the rated reviews in each split, preserving its rating distribution."""

    def compute_quotas(sizes: StratumSizes) -> StratumSizes:
        quotas: dict[Stratum, int] = {}
        for split in {split for split, _ in sizes}:
            quotas |= allocate_proportional_quotas(
                {key: size for key, size in sizes.items() if key[0] == split}, fraction
            )
        return quotas

    return sample_by_quota(
        reviews.filter(has_valid_rating()),
        ["split", "star_rating"],
        compute_quotas,
        seed,
    )


def undersample(
    reviews: DataFrame, seed: int = SampleSettings.balance_seed
) -> DataFrame:
    """Undersample every rating to exactly the size of the minority class."""

    def compute_quotas(sizes: StratumSizes) -> StratumSizes:
        return dict.fromkeys(sizes, min(sizes.values(), default=0))

    return sample_by_quota(
        reviews.filter(has_valid_rating()), ["star_rating"], compute_quotas, seed
    )


def mark_approx_undersample(
    reviews: DataFrame, seed: int = SampleSettings.balance_seed
) -> DataFrame:
    """Add to each rated review the ``keep_rate`` that balances the ratings and a ``kept`` flag sampled at that rate."""
    rated_reviews = reviews.filter(has_valid_rating())
    sizes = {
        (rating,): size
        for rating, size in rated_reviews.groupBy("star_rating").count().collect()
    }
    keep_rates = {
        stratum: min(sizes.values()) / size for stratum, size in sizes.items()
    }
    rated_reviews = rated_reviews.withColumn(
        "keep_rate", _lookup_by_stratum(["star_rating"], keep_rates).cast("double")
    )
    return rated_reviews.withColumn(
        "kept", uniform("review_id", seed) < col("keep_rate")
    )


def sample_by_quota(
    df: DataFrame,
    strata_columns: Sequence[str],
    quota_fn: Callable[[StratumSizes], StratumSizes],
    seed: int,
) -> DataFrame:
    """Take a uniform sample of an exact size from each of a small number of strata. ``review_id`` must be unique.

    Each stratum keeps the rows with the lowest random values. Ranking them would sort the whole stratum in one
    task, so the cutoff is found by radix selection instead: a histogram of the leading bits locates the bucket
    containing the cutoff, and the next histogram covers only that bucket. Each pass reads the key and strata
    columns and narrows the search 4096-fold. The sample itself is a plain filter, so no rows are shuffled.
    """
    random_value = random_long("review_id", seed)
    cutoffs: dict[Stratum, int] = {}
    remaining_quotas = None
    candidates, shift = df, 64
    while remaining_quotas is None or remaining_quotas:
        shift = max(shift - _BITS_PER_STEP, 0)
        histograms = _compute_histograms(
            candidates, strata_columns, shiftright(random_value, shift)
        )
        if remaining_quotas is None:
            sizes = {
                stratum: sum(histogram.values())
                for stratum, histogram in histograms.items()
            }
            remaining_quotas = {
                stratum: quota for stratum, quota in quota_fn(sizes).items() if quota
            }
        cutoff_buckets = {}
        for stratum in list(remaining_quotas):
            bucket, rank_in_bucket = _find_bucket_for_rank(
                histograms[stratum], remaining_quotas.pop(stratum)
            )
            if rank_in_bucket == histograms[stratum][bucket] or shift == 0:
                cutoffs[stratum] = ((bucket + 1) << shift) - 1
            else:
                cutoff_buckets[stratum], remaining_quotas[stratum] = (
                    bucket,
                    rank_in_bucket,
                )
        candidates = df.filter(
            shiftright(random_value, shift)
            == _lookup_by_stratum(strata_columns, cutoff_buckets)
        )
    return df.filter(random_value <= _lookup_by_stratum(strata_columns, cutoffs))


def _compute_histograms(
    df: DataFrame, strata_columns: Sequence[str], bucket_expr: Column
) -> dict[Stratum, dict[int, int]]:
    histograms: dict[Stratum, dict[int, int]] = defaultdict(dict)
    counts = (
        df.groupBy(*strata_columns, bucket_expr.alias("_bucket"))
        .count()
        .toArrow()
        .to_pydict()
    )
    for *stratum, bucket, count in zip(*counts.values()):
        histograms[tuple(stratum)][bucket] = count
    return histograms


def _find_bucket_for_rank(histogram: Mapping[int, int], rank: int) -> tuple[int, int]:
    """Return the bucket containing the ``rank``-th smallest value, and that value's rank within the bucket."""
    for bucket in sorted(histogram):
        if rank <= histogram[bucket]:
            return bucket, rank
        rank -= histogram[bucket]
    raise ValueError("a quota exceeds the size of its stratum")


def _lookup_by_stratum(
    strata_columns: Sequence[str], values: Mapping[Stratum, float]
) -> Column:
    """Build an expression that maps a row's stratum to its entry in ``values``, or to null if it has none."""
    case_expr = when(lit(False), None)
    for stratum, value in values.items():
        case_expr = case_expr.when(
            reduce(
                and_,
                (
                    col(name).eqNullSafe(key)
                    for name, key in zip(strata_columns, stratum)
                ),
            ),
            value,
        )
    return case_expr
