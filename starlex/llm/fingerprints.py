"""Order MinHash fingerprints (Marçais et al., 2019), as native expressions.

Plain MinHash sees a text as a set, so it misses repeats and moved passages. Here the second occurrence of a k-mer
differs from the first, and each entry of a fingerprint hashes several minimal k-mers in the order in which the text
has them. Two texts agree in an entry only if they share those k-mers and their order, as texts at a small edit
distance do.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    array_size,
    coalesce,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from starlex.llm.rows import bind_once, text_or_empty

# Thai, Lao, kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff"
_WORD = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
_ENTRY_DIGITS = 8
_EMPTY_ENTRY = "-" * _ENTRY_DIGITS
_POSITION_MASK = (1 << 32) - 1


def _pack_hash_and_position(hashed: Column, position: Column) -> Column:
    """One integer that sorts by the upper half of a hash and carries a position in its lower half."""
    return hashed.bitwiseAND(~_POSITION_MASK).bitwiseOR(position)


def _unpack_hash(element: Column) -> Column:
    return shiftright(element, 32)


def _unpack_position(element: Column) -> Column:
    return element.bitwiseAND(_POSITION_MASK)


def _rehash(element: Column, salt: Column) -> Column:
    return _pack_hash_and_position(
        xxhash64(_unpack_hash(element), salt), _unpack_position(element)
    )


def _hash_kmer_occurrences(kmers: Column) -> Column:
    """One element per position, which hashes the k-mer there together with how often it has occurred before."""

    def number(ordered: Column) -> Column:
        def run_end(element: Column, index: Column) -> Column:
            return when(
                ~_unpack_hash(element).eqNullSafe(
                    _unpack_hash(get(ordered, index + 1))
                ),
                index,
            )

        def count_up(ends: Column) -> Column:
            def run(end: Column, index: Column) -> Column:
                return sequence(lit(1), end - coalesce(get(ends, index - 1), lit(-1)))

            return flatten(transform(ends, run))

        return zip_with(
            ordered,
            bind_once(array_compact(transform(ordered, run_end)), count_up),
            _rehash,
        )

    return bind_once(sort_array(transform(kmers, _pack_hash_and_position)), number)


@dataclass(frozen=True)
class OrderMinHash:
    """How fingerprints are made: from k-mers of ``k`` words, with ``tuple_size`` of them in each entry.

    Each of the ``permutations`` of the k-mers is cut into ``2 ** bin_bits`` ranges that give one entry each, which
    is far cheaper than a permutation per entry. With ``bin_bits=0`` it is the textbook sketch.
    """

    k: int = 5
    tuple_size: int = 2
    permutations: int = 4
    bin_bits: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.k, self.tuple_size, self.permutations) < 1
            or not 0 <= self.bin_bits <= 16
        ):
            raise ValueError(
                "k, tuple_size and permutations must be positive, and bin_bits between 0 and 16"
            )

    def fingerprint(self, text: Column | str = "text") -> Column:
        """The fingerprint of a whole text: eight hex digits per entry, or dashes for a range without any k-mer.

        A text of fewer than ``k`` words is a single k-mer. Null, empty and blank texts share one fingerprint.
        """

        def sketch(kmers: Column) -> Column:
            seeds = sequence(lit(1), lit(self.permutations))
            return bind_once(
                _hash_kmer_occurrences(kmers),
                lambda elements: flatten(
                    transform(seeds, lambda seed: self._entries(kmers, elements, seed))
                ),
            )

        words = regexp_extract_all(text_or_empty(text), lit(_WORD), 0)
        return array_join(
            bind_once(
                bind_once(transform(words, lambda word: xxhash64(word)), self._kmers),
                sketch,
            ),
            "",
        )

    def _kmers(self, words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - self.k, lit(0)))
        return transform(
            starts,
            lambda start: xxhash64(
                *(get(words, start + step) for step in range(self.k))
            ),
        )

    def _bin_of(self, element: Column) -> Column:
        return (
            shiftrightunsigned(element, 64 - self.bin_bits)
            if self.bin_bits
            else element.bitwiseAND(0)
        )

    def _entries(self, kmers: Column, elements: Column, seed: Column) -> Column:
        """The entries that one permutation gives."""

        def minimal(ranked: Column) -> Column:
            def is_minimal(element: Column, index: Column) -> Column:
                return ~self._bin_of(element).eqNullSafe(
                    self._bin_of(get(ranked, index - self.tuple_size))
                )

            return F.filter(ranked, is_minimal)

        def entry(members: Column) -> Column:
            in_text_order = transform(
                sort_array(transform(members, _unpack_position)), lambda at: kmers[at]
            )
            digits = lower(F.hex(shiftrightunsigned(xxhash64(in_text_order, seed), 32)))
            return when(size(members) > 0, lpad(digits, _ENTRY_DIGITS, "0")).otherwise(
                _EMPTY_ENTRY
            )

        def per_bin(chosen: Column) -> Column:
            bins = sequence(lit(0), lit((1 << self.bin_bits) - 1))
            return transform(
                bins,
                lambda bin_: bind_once(
                    F.filter(chosen, lambda e: self._bin_of(e) == bin_), entry
                ),
            )

        return bind_once(
            bind_once(
                sort_array(transform(elements, lambda element: _rehash(element, seed))),
                minimal,
            ),
            per_bin,
        )


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """The share of equal entries among those that either fingerprint has, from 0 to 1. Null if either is null."""

    def entries(fingerprint: Column | str) -> Column:
        return regexp_extract_all(fingerprint, lit(f".{{{_ENTRY_DIGITS}}}"), 0)

    def agree(left: Column, right: Column) -> Column:
        return when((left != _EMPTY_ENTRY) | (right != _EMPTY_ENTRY), left == right)

    def share(votes: Column) -> Column:
        return try_divide(array_size(array_remove(votes, False)), array_size(votes))

    return bind_once(
        array_compact(zip_with(entries(one), entries(other), agree)), share
    )
