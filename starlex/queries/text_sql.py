"""DuckDB reference SQL for ``queries.text``.

Each step reads ``id`` and a non-null ``text`` (or ``tokens``) column from the previous step.
"""

_NON_WHITESPACE_PATTERN = r"[^ \t\n\x0B\f\r]"
_URL_PATTERN = (
    rf"(?:https?://|www\.){_NON_WHITESPACE_PATTERN}+"
    rf"|[A-Za-z0-9][A-Za-z0-9.-]{{0,62}}\.(?:com|org|net|edu|gov|io)\b{_NON_WHITESPACE_PATTERN}*"
)
_TOKEN_PATTERN = rf"{_URL_PATTERN}|\d+[.,/][\d.,/]*\d|n''t\b|''(?:s|m|d|ll|re|ve)\b|[A-Za-z0-9]+|{_NON_WHITESPACE_PATTERN}"
_NUMBER_WORD_PATTERN = (
    "zero|one|two|three|four|five|six|seven|eight|nine|ten|eleven|twelve|(?:thir|four|fif|six|seven|eigh|nine)teen"
    "|(?:twen|thir|for|fif|six|seven|eigh|nine)ty|hundred|thousand|million|billion|trillion"
)
_IS_NUMBER = (
    rf"regexp_full_match(lower(token), '\d[\d.,]*|\d+/\d+|{_NUMBER_WORD_PATTERN}')"
)
_IS_URL = f"regexp_full_match(token, '{_URL_PATTERN}')"
_IS_STOP_WORD = "list_contains(stop_list, lower(token))"
_NEGATIONS = "('no', 'not', 'nor', 'never', 'neither', 'cannot')"
_STOP_LIST_SUBQUERY = "(SELECT coalesce(list(word), []) AS stop_list FROM stop_words)"
_NON_NEGATION_STOP_LIST_SUBQUERY = f"(SELECT coalesce(list(word), []) AS stop_list FROM stop_words WHERE word NOT IN {_NEGATIONS})"
_LEMMA_LETTERS_EXPR = "regexp_replace(coalesce(lemma, token), '[^A-Za-z]', '', 'g')"


def _concat_ws_sql(list_expr: str, separator: str = "") -> str:
    return f"coalesce(array_to_string({list_expr}, '{separator}'), '')"


def _code_point_to_char_sql(code_point: str, min_code_point: int) -> str:
    is_valid = f"{code_point} BETWEEN {min_code_point} AND 1114111 AND {code_point} NOT BETWEEN 55296 AND 57343"
    return f"chr(CASE WHEN {is_valid} THEN {code_point} END::INTEGER)"


_STRIP_MARKUP_STEP = f"""
SELECT id, {_concat_ws_sql("list_filter(regexp_split_to_array(text, '<!--|-->|<[/!]?[A-Za-z][^>]*>'), lambda p: p <> '')", " ")}
    AS text
FROM previous"""

_ENTITY_CODE_POINT_EXPR = """TRY_CAST(CASE
    WHEN regexp_full_match(p, '&#[0-9]+;') THEN p[3:-2]
    WHEN regexp_full_match(p, '&#[xX][0-9a-fA-F]+;') THEN '0x' || p[4:-2] END AS BIGINT)"""
_ENTITY_PARTS_EXPR = f"""list_transform(
    regexp_extract_all(text, '&[^&;]*;|[^&]+|&'), lambda p: coalesce(glyphs[p], {_code_point_to_char_sql(_ENTITY_CODE_POINT_EXPR, 1)}, p))"""
_DECODE_ENTITIES_STEP = f"""
SELECT id, {_concat_ws_sql(_ENTITY_PARTS_EXPR)} AS text
FROM previous, (SELECT map(list('&' || entity || ';'), list(glyph)) AS glyphs FROM html_entities)"""

_HEX_ESCAPE_PATTERN = r"\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|U[0-9a-fA-F]{8})"
_OCTAL_CODE_POINT_EXPR = (
    "(p[2:]::INTEGER // 100 * 64 + p[2:]::INTEGER // 10 % 10 * 8 + p[2:]::INTEGER % 10)"
)
_DECODE_ESCAPES_STEP = rf"""
SELECT id, list_count(pieces) < len(pieces) AS malformed, if(malformed, text, {_concat_ws_sql("pieces")}) AS text
FROM (
    SELECT id, text, list_transform(
        regexp_extract_all(text, '(?s)[^\\]+|\\[0-7]{{1,3}}|{_HEX_ESCAPE_PATTERN}|\\.?'),
        lambda p: CASE
            WHEN p[1] <> '\' THEN p
            WHEN regexp_full_match(p, '\\[0-7]+') THEN chr({_OCTAL_CODE_POINT_EXPR})
            WHEN regexp_full_match(p, '{_HEX_ESCAPE_PATTERN}') THEN {_code_point_to_char_sql("('0x' || p[3:])::BIGINT", 0)}
            WHEN p[2:] IN ('', 'x', 'u', 'U') THEN NULL
            WHEN p[2] IN ('\', '''', '"') THEN p[2]
            WHEN p[2] = chr(10) THEN ''
            WHEN contains('abtnvfr', p[2]) THEN chr(6 + strpos('abtnvfr', p[2])::INTEGER)
            ELSE p END) AS pieces
    FROM previous)"""

_ASCII_FOLD_PARTS_EXPR = r"""list_transform(
    regexp_extract_all(text, '[\x00-\x7F]+|[^\x00-\x7F]'), lambda p: if(unicode(p) < 128, p, replacements[p]))"""
_ASCII_FOLD_STEP = f"""
SELECT id, {_concat_ws_sql(_ASCII_FOLD_PARTS_EXPR)} AS text
FROM previous, (SELECT map(list(glyph), list(replacement)) AS replacements FROM ascii_folds)"""

_EXPANDED_PARTS_EXPR = "list_transform(string_split(replace(text, chr(8217), ''''), ' '), lambda p: coalesce(long[p], p))"
_EXPAND_CONTRACTIONS_STEP = f"""
SELECT id, {_concat_ws_sql(_EXPANDED_PARTS_EXPR, " ")} AS text
FROM previous, (SELECT map(list(contraction), list(expansion)) AS long FROM contractions)"""

_TOKENIZE_STEP = rf"""
SELECT id, regexp_extract_all(regexp_replace(text, 'n''t\b', ' n''t', 'g'), '{_TOKEN_PATTERN}') AS tokens FROM previous"""

_SELECT_CONTENT_TOKENS = f"SELECT id, list_filter(tokens, lambda token: NOT ({_IS_NUMBER} OR {_IS_URL} OR {_IS_STOP_WORD})) AS tokens"

_LEMMATIZE_STEP = f"""
SELECT id, coalesce(kept, []) AS tokens
FROM previous LEFT JOIN (
    SELECT id, list(if(lemma = '-PRON-', token, {_LEMMA_LETTERS_EXPR}) ORDER BY place) AS kept
    FROM (SELECT id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM previous)
    LEFT JOIN lemmas ON form = token
    WHERE lemma = '-PRON-' OR length({_LEMMA_LETTERS_EXPR}) > 1
    GROUP BY id) USING (id)"""

_TEXT_TO_TOKENS_STEPS = (
    _STRIP_MARKUP_STEP,
    _DECODE_ENTITIES_STEP,
    _ASCII_FOLD_STEP,
    _EXPAND_CONTRACTIONS_STEP,
    _TOKENIZE_STEP,
)
_CLEAN_STEPS = (
    *_TEXT_TO_TOKENS_STEPS,
    f"{_SELECT_CONTENT_TOKENS} FROM previous, {_STOP_LIST_SUBQUERY}",
    _LEMMATIZE_STEP,
)
_CLEAN_KEEPING_NEGATION_STEPS = (
    *(
        _STRIP_MARKUP_STEP,
        _DECODE_ENTITIES_STEP,
        _DECODE_ESCAPES_STEP,
        _ASCII_FOLD_STEP,
        _EXPAND_CONTRACTIONS_STEP,
        _TOKENIZE_STEP,
    ),
    f"{_SELECT_CONTENT_TOKENS} FROM previous, {_NON_NEGATION_STOP_LIST_SUBQUERY}",
    _LEMMATIZE_STEP,
)

_DOCUMENT_EXPR = "review_headline || ' - ' || review_body"
_TOKENS_AS_TEXT_EXPR = f"if(tokens IS NULL, NULL, {_concat_ws_sql('tokens', ' ')})"
_STORED_TOKENS_EXPR = "if(len(tokens) = 0, [''], tokens)"


def _apply_steps_sql(
    steps: tuple[str, ...], text_expr: str = "review_body", table: str = "raw_reviews"
) -> str:
    """Build SQL that applies ``steps`` to ``text_expr`` and left joins the output columns back to ``table``."""
    ctes = [
        f"step0 AS (SELECT DISTINCT review_id AS id, {text_expr} AS text FROM {table} WHERE ({text_expr}) IS NOT NULL)"
    ]
    ctes += [
        f"step{n + 1} AS MATERIALIZED ({step.replace('previous', f'step{n}')})"
        for n, step in enumerate(steps)
    ]
    return f"{table} LEFT JOIN (WITH {', '.join(ctes)} FROM step{len(steps)}) ON id = review_id"


def cleaned_reviews_sql(table: str) -> str:
    """Build a subquery that adds the ``review_body_clean`` column to ``table``."""
    with_tokens = _apply_steps_sql(_CLEAN_STEPS, _DOCUMENT_EXPR, table)
    return f"(SELECT * EXCLUDE (id, tokens), {_STORED_TOKENS_EXPR} AS review_body_clean FROM {with_tokens})"


def _drop_tokens_sql(condition: str) -> str:
    return f"""
SELECT review_id, kept AS tokens, (len(tokens) - len(kept))::INTEGER AS dropped
FROM (SELECT review_id, tokens, list_filter(tokens, lambda token: NOT {condition}) AS kept
      FROM {_BODY_TOKENS_SUBQUERY}, {_STOP_LIST_SUBQUERY})"""


_BODY_TOKENS_SUBQUERY = _apply_steps_sql((_ASCII_FOLD_STEP, _TOKENIZE_STEP))

JOIN_HEADLINE_BODY_SQL = (
    f"SELECT review_id, {_DOCUMENT_EXPR} AS document FROM raw_reviews"
)

HTML_TO_TEXT_SQL = f"SELECT review_id, text AS plain_text FROM {_apply_steps_sql((_STRIP_MARKUP_STEP, _DECODE_ENTITIES_STEP))}"

DECODE_ESCAPES_SQL = f"SELECT review_id, text AS decoded_text, malformed FROM {_apply_steps_sql((_DECODE_ESCAPES_STEP,))}"

ASCII_FOLD_SQL = (
    f"SELECT review_id, text AS ascii_text FROM {_apply_steps_sql((_ASCII_FOLD_STEP,))}"
)

NORMALIZE_APOSTROPHES_SQL = """
SELECT review_id, replace(review_body, chr(8217), '''') AS normalized_text FROM raw_reviews"""

EXPAND_CONTRACTIONS_SQL = f"SELECT review_id, text AS expanded_text FROM {_apply_steps_sql((_EXPAND_CONTRACTIONS_STEP,))}"

TOKENIZE_SQL = f"SELECT review_id, tokens FROM {_BODY_TOKENS_SUBQUERY}"

DROP_NUMBERS_SQL = _drop_tokens_sql(_IS_NUMBER)

DROP_STOPWORDS_SQL = _drop_tokens_sql(_IS_STOP_WORD)

DROP_URLS_SQL = f"""
SELECT review_id, list_filter(found, lambda token: NOT {_IS_URL}) AS tokens,
    list_filter(found, lambda token: {_IS_URL}) AS urls
FROM (SELECT review_id, tokens AS found FROM {_BODY_TOKENS_SUBQUERY})"""

LETTERS_ONLY_SQL = f"""
SELECT review_id, list_transform(tokens, lambda token: regexp_replace(token, '[^A-Za-z]', '', 'g')) AS tokens
FROM {_BODY_TOKENS_SUBQUERY}"""

DROP_SHORT_TOKENS_SQL = f"""
SELECT review_id, list_filter(tokens, lambda token: length(token) > 1) AS tokens FROM {_BODY_TOKENS_SUBQUERY}"""

LEMMATIZE_SQL = f"SELECT review_id, tokens FROM {_apply_steps_sql((_ASCII_FOLD_STEP, _TOKENIZE_STEP, _LEMMATIZE_STEP))}"

CLEAN_TEXT_SQL = f"SELECT review_id, {_TOKENS_AS_TEXT_EXPR} AS cleaned_text FROM {_apply_steps_sql(_CLEAN_STEPS)}"

SPLIT_TOKENS_SQL = f"SELECT review_id, {_STORED_TOKENS_EXPR} AS tokens FROM {_apply_steps_sql(_CLEAN_STEPS)}"

CLEAN_REVIEWS_SQL = f"""
SELECT review_id, product_id, product_title, review_body_clean, star_rating FROM {cleaned_reviews_sql("raw_reviews")}"""

TEXTCLEAN_SQL = f"""
SELECT review_id, cleaned_title, cleaned_headline
FROM (SELECT review_id, {_TOKENS_AS_TEXT_EXPR} AS cleaned_title FROM {_apply_steps_sql(_CLEAN_STEPS, "product_title")})
JOIN (SELECT DISTINCT review_id, {_TOKENS_AS_TEXT_EXPR} AS cleaned_headline FROM {_apply_steps_sql(_CLEAN_STEPS, "review_headline")})
USING (review_id)"""

CLEAN_KEEPING_NEGATION_SQL = f"""
SELECT review_id, {_STORED_TOKENS_EXPR} AS review_body_clean,
    len(list_filter(tokens, lambda token: lower(token) IN {_NEGATIONS}))::INTEGER AS negations
FROM {_apply_steps_sql(_CLEAN_KEEPING_NEGATION_STEPS, _DOCUMENT_EXPR)}"""

TOKEN_LOSS_BY_RULE_SQL = f"""
SELECT CASE WHEN {_IS_NUMBER} THEN 'number' WHEN {_IS_URL} THEN 'url' WHEN {_IS_STOP_WORD} THEN 'stop_word'
            WHEN lemma = '-PRON-' THEN 'pronoun' WHEN length({_LEMMA_LETTERS_EXPR}) < 2 THEN 'too_short'
            ELSE 'kept' END AS outcome,
    count(*) AS tokens, count(DISTINCT token) AS distinct_tokens, count(DISTINCT id) AS reviews
FROM (SELECT id, unnest(tokens) AS token FROM (SELECT DISTINCT id, tokens FROM {_apply_steps_sql(_TEXT_TO_TOKENS_STEPS, _DOCUMENT_EXPR)}))
LEFT JOIN lemmas ON form = token, {_STOP_LIST_SUBQUERY}
GROUP BY outcome"""
