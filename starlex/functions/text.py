"""SQL expressions for text normalization. All of them propagate nulls.

Expensive transformations are guarded by a cheap check, since most reviews do not need them.
"""

from collections.abc import Mapping

from starlex.functions.sql import bind_once, literal, map_lookup, full_match

# HTML tags and comment delimiters. Content between them is kept as text, even in comments, scripts and styles.
MARKUP_PATTERN = r"<(?:!--|[/!]?[A-Za-z][^>]*+>)|-->"

# Single-character escape sequences and their values. A backslash before a newline is a line continuation.
SIMPLE_ESCAPES = {
    "\\\\": "\\",
    "\\'": "'",
    '\\"': '"',
    "\\a": "\a",
    "\\b": "\b",
    "\\t": "\t",
    "\\n": "\n",
    "\\v": "\v",
    "\\f": "\f",
    "\\r": "\r",
    "\\\n": "",
}
_OCTAL_ESCAPE = r"\\[0-7]{1,3}"
_HEX_ESCAPE = r"\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U\p{XDigit}{8})"
_TRUNCATED_ESCAPE = r"\\[xuU]?"
_ESCAPE_SPLIT_PATTERN = rf"(?s)[^\\]+|{_OCTAL_ESCAPE}|{_HEX_ESCAPE}|\\.?"

_NUL_ENTITY = r"#[xX]?0+"
_DECIMAL_ENTITY = r"#0*[0-9]{1,7}"
_HEX_ENTITY = r"#[xX]0*\p{XDigit}{1,6}"

_ASCII_SPLIT_PATTERN = r"\p{ASCII}+|\P{ASCII}"
_APOSTROPHE = literal("'")
# Match consecutive words with no apostrophe as a single segment to avoid one lookup per word.
_CONTRACTION_SPLIT_PATTERN = r"[^']* |[^ ]+"


def _code_point_to_char(code_point: str) -> str:
    """Convert a code point to its character, or null for a surrogate or a value outside the Unicode range."""
    # Prepend an explicit byte-order mark so the decoder does not consume an input of U+FEFF as the BOM.
    decoded = "decode(unhex(concat('0000FEFF', lpad(hex(code), 8, '0'))), 'UTF-32')"
    return bind_once(
        "code",
        code_point,
        f"if(code < {0xD800} OR (code > {0xDFFF} AND code <= {0x10FFFF}), {decoded}, NULL)",
    )


def join_headline_body(headline: str, body: str) -> str:
    """Concatenate a review's headline and body. The result is null if either is null."""
    return f"concat({headline}, ' - ', {body})"


def strip_markup(text: str) -> str:
    """Remove tags and comment delimiters, joining the remaining non-empty segments with a space."""
    # No tag can end after the last '>'. Skip tag matching on that tail, which would be rescanned for every '<' in it.
    segments_with_tail = bind_once(
        "parts",
        f"split(left(html, length(html) - length(tail)), {literal(MARKUP_PATTERN)})",
        "concat(slice(parts, 1, array_size(parts) - 1), split(concat(element_at(parts, -1), tail), '<!--'))",
    )
    segments = bind_once(
        "tail",
        "substring_index(html, '>', -1)",
        f"if(contains(tail, '<'), {segments_with_tail}, split(html, {literal(MARKUP_PATTERN)}))",
    )
    stripped = f"array_join(array_remove({segments}, ''), ' ')"
    return bind_once(
        "html",
        text,
        f"if(contains(html, '<') OR contains(html, '-->'), {stripped}, html)",
    )


def decode_entities(text: str, entities: Mapping[str, str]) -> str:
    """Decode ``&name;``, ``&#65;`` and ``&#x41;`` in one pass. Unknown or malformed entities are left unchanged."""
    code_point = f"""CASE
        WHEN {full_match("name", _NUL_ENTITY)} THEN NULL
        WHEN {full_match("name", _DECIMAL_ENTITY)} THEN bigint(substr(name, 2))
        WHEN {full_match("name", _HEX_ENTITY)} THEN bigint(conv(substr(name, 3), 16, 10))
    END"""
    decoded_char = f"if(name = piece, NULL, coalesce({map_lookup('name', entities)}, {_code_point_to_char(code_point)}))"
    decoded_segment = bind_once(
        "name",
        "substring_index(piece, ';', 1)",
        f"coalesce(concat({decoded_char}, substr(piece, length(name) + 2)), concat('&', piece))",
    )
    segments = f"transform(split(coded, '&'), (piece, place) -> if(place = 0, piece, {decoded_segment}))"
    return bind_once(
        "coded", text, f"if(contains(coded, '&'), array_join({segments}, ''), coded)"
    )


def html_to_text(text: str, entities: Mapping[str, str]) -> str:
    """Strip markup and then decode entities, so that escaped tags are preserved as text."""
    return decode_entities(strip_markup(text), entities)


def try_decode_escapes(text: str) -> str:
    """Decode backslash escapes, returning null if any is malformed. Unknown escapes are left unchanged."""
    decoded = f"""CASE
        WHEN {full_match("piece", _OCTAL_ESCAPE)} THEN {_code_point_to_char("bigint(conv(substr(piece, 2), 8, 10))")}
        WHEN {full_match("piece", _HEX_ESCAPE)} THEN {_code_point_to_char("bigint(conv(substr(piece, 3), 16, 10))")}
        WHEN NOT {full_match("piece", _TRUNCATED_ESCAPE)} THEN coalesce({map_lookup("piece", SIMPLE_ESCAPES)}, piece)
    END"""
    joined = bind_once(
        "pieces",
        f"transform(regexp_extract_all(escaped, {literal(_ESCAPE_SPLIT_PATTERN)}, 0), piece -> {decoded})",
        "if(exists(pieces, piece -> piece IS NULL), NULL, array_join(pieces, ''))",
    )
    backslash = literal("\\")
    return bind_once(
        "escaped", text, f"if(contains(escaped, {backslash}), {joined}, escaped)"
    )


def decode_escapes(text: str) -> str:
    """Decode backslash escapes, falling back to the original text if any is malformed."""
    return bind_once(
        "original", text, f"coalesce({try_decode_escapes('original')}, original)"
    )


def ascii_fold(text: str, replacements: Mapping[str, str]) -> str:
    """Replace each non-ASCII code point with its entry in ``replacements``, or remove it if it has none."""
    segments = f"regexp_extract_all(accented, {literal(_ASCII_SPLIT_PATTERN)}, 0)"
    folded = f"transform({segments}, piece -> if(ascii(piece) < 128, piece, {map_lookup('piece', replacements)}))"
    return bind_once(
        "accented",
        text,
        f"if(octet_length(accented) > length(accented), array_join({folded}, ''), accented)",
    )


def normalize_apostrophes(text: str) -> str:
    """Replace typographic apostrophes with ASCII apostrophes."""
    return f"replace({text}, '\N{RIGHT SINGLE QUOTATION MARK}', {_APOSTROPHE})"


def expand_contractions(text: str, contractions: Mapping[str, str]) -> str:
    """Expand space-delimited contractions in a single pass. Matching is exact, including case and punctuation."""
    expanded = f"coalesce({map_lookup('piece', contractions)}, piece)"
    if all("'" in contraction for contraction in contractions):
        segments = (
            f"regexp_extract_all({text}, {literal(_CONTRACTION_SPLIT_PATTERN)}, 0)"
        )
        return f"array_join(transform({segments}, piece -> {expanded}), '')"
    return f"array_join(transform(split({text}, ' '), piece -> {expanded}), ' ')"
