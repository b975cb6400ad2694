"""SQL expressions that tokenize ASCII text and filter or normalize token arrays. All of them propagate nulls."""

from collections.abc import Iterable

from starlex.functions.sql import is_in, bind_once, literal, full_match

# A URL: it has a scheme, starts with "www." or has a host under a common top-level domain.
URL_PATTERN = r"(?:https?://|www\.)\S+|\p{Alnum}[\p{Alnum}.-]{0,62}\.(?:com|org|net|edu|gov|io)\b\S*"
# A number in digits, such as 1,000 or 3/4.
NUMERAL_PATTERN = r"\d[\d.,]*|\d+/\d+"
# English number words.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion trillion""".split()
)
# Sentinel lemma that marks a token as a pronoun.
PRONOUN_LEMMA = "-PRON-"

# Token patterns in priority order. The first is only a fast path for the last: it matches plain words,
# which none of the patterns in between can match, without trying those patterns.
_TOKEN_PATTERNS = (
    r"\p{Alnum}++(?![.,/:'-]\S)",
    URL_PATTERN,
    r"\d+[.,/][\d.,/]*\d",
    r"n't\b",
    r"'(?:s|m|d|ll|re|ve)\b",
    r"\p{Alnum}+",
)
_PUNCTUATION = r"\S"
_PLAIN_WORD = r"\p{Alpha}{2,}"
_NON_LETTER = literal(r"\P{Alpha}")


def tokenize(text: str, keep_punctuation: bool = True) -> str:
    """Tokenize text into words, clitics, numbers, whole URLs and, optionally, each other non-whitespace character."""
    negation_pattern = literal(r"n't\b")
    replacement = literal(" n't")
    patterns = "|".join(
        (*_TOKEN_PATTERNS, _PUNCTUATION) if keep_punctuation else _TOKEN_PATTERNS
    )
    return f"regexp_extract_all(regexp_replace({text}, {negation_pattern}, {replacement}), {literal(f' ?+({patterns})')}, 1)"


def is_in_word_list(token: str, words: Iterable[str]) -> str:
    """Check whether the lowercased token is in ``words``."""
    return is_in(f"lower({token})", words)


def is_numeral(token: str) -> str:
    """Check whether the token is a number in digits. Letters sort after ':', so words short-circuit the regex."""
    return f"({token} < ':' AND {full_match(token, NUMERAL_PATTERN)})"


def is_number(token: str) -> str:
    """Check whether the token is a number, in digits or spelled out."""
    return f"({is_numeral(token)} OR {is_in_word_list(token, NUMBER_WORDS)})"


def is_url(token: str) -> str:
    """Check whether the token is a URL."""
    return f"((contains({token}, '.') OR contains({token}, ':')) AND {full_match(token, URL_PATTERN)})"


def drop_numbers(tokens: str) -> str:
    """Remove number tokens."""
    return f"filter({tokens}, token -> NOT {is_number('token')})"


def drop_urls(tokens: str) -> str:
    """Remove URL tokens."""
    return f"filter({tokens}, token -> NOT {is_url('token')})"


def filter_urls(tokens: str) -> str:
    """Keep only URL tokens."""
    return f"filter({tokens}, token -> {is_url('token')})"


def drop_stop_words(tokens: str, stop_words: Iterable[str]) -> str:
    """Remove stop words, ignoring token case."""
    return f"filter({tokens}, token -> NOT {is_in_word_list('token', stop_words)})"


def filter_content_tokens(tokens: str, stop_words: Iterable[str]) -> str:
    """Remove numbers, URLs and stop words in a single pass."""
    is_excluded_word = is_in_word_list("token", NUMBER_WORDS.union(stop_words))
    return f"filter({tokens}, token -> NOT ({is_excluded_word} OR {is_numeral('token')} OR {is_url('token')}))"


def strip_non_letters(tokens: str) -> str:
    """Remove all characters except A-Z and a-z from each token, which may leave it empty."""
    return f"transform({tokens}, token -> regexp_replace(token, {_NON_LETTER}, ''))"


def drop_short_tokens(tokens: str) -> str:
    """Remove tokens shorter than two characters."""
    return f"filter({tokens}, token -> length(token) > 1)"


def normalize_token(token: str, lemma: str) -> str:
    """Normalize a token given its nullable ``lemma``, returning ``''`` if the token should be dropped.

    Pronouns are left unchanged. Other tokens are replaced by their lemma, if any, with non-letters removed.
    At least two letters must remain.
    """
    word = f"coalesce({lemma}, {token})"
    return f"""CASE
        WHEN {full_match(word, _PLAIN_WORD)} THEN {word}
        WHEN {lemma} = {literal(PRONOUN_LEMMA)} THEN {token}
        ELSE regexp_extract(regexp_replace({word}, {_NON_LETTER}, ''), {literal(_PLAIN_WORD)}, 0)
    END"""


def normalize_tokens(tokens: str, lemmas: str) -> str:
    """Apply ``normalize_token`` to parallel arrays of tokens and lemmas, dropping empty results."""
    return f"array_remove(zip_with({tokens}, {lemmas}, (token, lemma) -> {normalize_token('token', 'lemma')}), '')"


def join_tokens(tokens: str) -> str:
    """Join tokens into a space-separated string."""
    return f"array_join({tokens}, ' ')"


def split_tokens(text: str) -> str:
    """Split cleaned text on spaces. Empty text yields ``['']``, the stored placeholder for a review with no words."""
    return f"split({text}, ' ')"


def fill_empty_tokens(tokens: str) -> str:
    """Replace an empty array with ``['']``. Equivalent to joining and re-splitting, without building the string."""
    return bind_once("kept", tokens, "if(array_size(kept) = 0, array(''), kept)")
