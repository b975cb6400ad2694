"""Load the word lists used for text cleaning."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, octet_length

from starlex.runtime import INLINE_BYTES
from starlex.sources.tables import read_table

WORD_LISTS = ("html_entities", "ascii_folds", "contractions", "stop_words", "lemmas")


@dataclass(frozen=True)
class Lexicon:
    """Word lists, named after their source tables. ``lemmas`` remains a DataFrame if it is too large to inline."""

    html_entities: Mapping[str, str] = field(default_factory=dict)
    ascii_folds: Mapping[str, str] = field(default_factory=dict)
    contractions: Mapping[str, str] = field(default_factory=dict)
    stop_words: frozenset[str] = frozenset()
    lemmas: Mapping[str, str] | DataFrame = field(default_factory=dict)


def load_lexicon(spark: SparkSession, base_dir: str, *list_names: str) -> Lexicon:
    """Load the named word lists, or all five by default, from the tables in ``base_dir``.

    Each list's size is checked before it is collected to the driver. Only the lemmas, which scale with the language's
    vocabulary, may exceed ``INLINE_BYTES``; they then remain a DataFrame instead of being inlined in the query plan.
    """
    tables = {
        name: read_table(spark, base_dir, name) for name in list_names or WORD_LISTS
    }
    entries_df = reduce(
        DataFrame.union,
        (df.select(lit(name), df[0], df[-1]) for name, df in tables.items()),
    )
    entries_df = entries_df.toDF("list", "key", "value")
    list_sizes = (
        entries_df.groupBy("list")
        .agg(F.sum(octet_length(concat_ws("", "key", "value"))))
        .collect()
    )
    oversized_lists = {
        name for name, size_bytes in list_sizes if size_bytes > INLINE_BYTES.of(spark)
    }
    if oversized_lists - {"lemmas"}:
        raise ValueError(
            f"word lists {sorted(oversized_lists - {'lemmas'})} exceed {INLINE_BYTES.setting}"
        )

    lookups: dict[str, dict[str, str]] = {name: {} for name in WORD_LISTS}
    for name, key, value in zip(
        *entries_df.filter(~col("list").isin(*oversized_lists))
        .toArrow()
        .to_pydict()
        .values()
    ):
        lookups[name][key] = value
    return Lexicon(
        html_entities=lookups["html_entities"],
        ascii_folds=lookups["ascii_folds"],
        contractions=lookups["contractions"],
        stop_words=frozenset(lookups["stop_words"]),
        lemmas=tables["lemmas"] if oversized_lists else lookups["lemmas"],
    )
