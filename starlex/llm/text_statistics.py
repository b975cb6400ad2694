"""Surface statistics of a whole text, as one native expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_remove,
    coalesce,
    get,
    greatest,
    lit,
    log1p,
    regexp_count,
    regexp_replace,
    replace,
    right,
    rtrim,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from starlex.llm.rows import bind_once, text_or_empty

# Lower-case and caseless letters and spaces make up most of a text. The other classes are counted in what is left.
_PLAIN_TEXT_PATTERN = r"[a-z \p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_CHARACTER_CLASSES = {
    "capital_share": r"[\p{Lu}\p{Lt}]",
    "digit_share": r"\p{N}",
    "full_stop_share": r"[.。]",
    "comma_share": r"[,;:，、]",
    "exclamation_share": r"[!?]",
    "bracket_share": r"[()\[\]{}<>]",
    "symbol_share": r"""[^\p{L}\p{N}\s.。,;:，、!?()'"’“”-]""",
    "broken_share": r"[\ufffd\p{C}&&[^\s]]",
}
_LINE_TERMINATOR_PATTERN = r"""[.!?。"”')]"""
_SHORT_WORD_LENGTH = 3


def _safe_ratio(part: Column, whole: Column) -> Column:
    return part / greatest(whole, lit(1))


def _duplicate_ratio(items: Column) -> Column:
    return _safe_ratio(size(items) - size(array_distinct(items)), size(items))


def _character_statistics(text: Column) -> Column:
    def shares(marks: Column, n_chars: Column) -> Column:
        others = {
            name: F.length(regexp_replace(marks, kind, ""))
            for name, kind in _CHARACTER_CLASSES.items()
        }
        return struct(
            n_chars.cast("double").alias("count"),
            *(
                _safe_ratio(F.length(marks) - rest, n_chars).alias(name)
                for name, rest in others.items()
            ),
            _safe_ratio(regexp_count(marks, lit("://")), n_chars).alias("link_share"),
        )

    return bind_once(
        regexp_replace(text, _PLAIN_TEXT_PATTERN, ""),
        lambda marks: bind_once(F.length(text), lambda n: shares(marks, n)),
    )


def _word_statistics(words: Column) -> Column:
    count = size(words)
    pairs = transform(words, lambda word, index: xxhash64(word, get(words, index + 1)))

    def describe(lengths: Column) -> Column:
        return struct(
            count.cast("double").alias("count"),
            _safe_ratio(
                aggregate(lengths, lit(0), lambda total, length: total + length), count
            ).alias("mean_length"),
            coalesce(array_max(lengths), lit(0)).cast("double").alias("max_length"),
            _safe_ratio(
                size(F.filter(lengths, lambda length: length <= _SHORT_WORD_LENGTH)),
                count,
            ).alias("short_share"),
            # Unlike the plain share of distinct words, this hardly falls as a text gets longer.
            _safe_ratio(log1p(size(array_distinct(words))), log1p(count)).alias(
                "variety"
            ),
            bind_once(pairs, _duplicate_ratio).alias("repeated_pair_share"),
        )

    return bind_once(transform(words, lambda word: F.length(word)), describe)


def _line_statistics(lines: Column) -> Column:
    count = size(lines)
    characters = aggregate(lines, lit(0), lambda total, line: total + F.length(line))
    ended = F.filter(
        lines, lambda line: right(rtrim(line), lit(1)).rlike(_LINE_TERMINATOR_PATTERN)
    )
    return struct(
        count.cast("double").alias("count"),
        _safe_ratio(characters, count).alias("mean_length"),
        _duplicate_ratio(lines).alias("repeated_share"),
        _safe_ratio(size(ended), count).alias("ended_share"),
    )


def text_statistics(text: Column | str = "text") -> Column:
    """Structs of doubles that describe a text's ``characters``, ``words`` and ``lines``. Null counts as empty."""

    def describe(whole: Column) -> Column:
        return struct(
            _character_statistics(whole).alias("characters"),
            bind_once(array_remove(split(whole, r"\s+"), ""), _word_statistics).alias(
                "words"
            ),
            bind_once(
                array_remove(split(replace(whole, lit("\r")), "\n"), ""),
                _line_statistics,
            ).alias("lines"),
        )

    return bind_once(text_or_empty(text), describe)
