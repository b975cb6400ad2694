"""Tests for the cleaning rules on hand-picked texts. All texts are synthetic, and some are deliberately malformed."""

import dataclasses
import time

import pytest
from pyspark.sql.functions import expr

from starlex.functions import text as text_rules
from starlex.functions import tokens as token_rules
from starlex.functions.sql import literal, map_lookup
from starlex.operators.cleaning import TextCleaner
from starlex.plans.word_lists import write_default_word_lists
from starlex.queries import reviews, text, vocabulary
from starlex.runtime import INLINE_BYTES
from starlex.settings import CleaningSettings
from starlex.sources.lexicons import Lexicon, load_lexicon
from starlex.sources.tables import read_table
from tests.support import get_physical_plan

LEXICON = Lexicon(
    html_entities={"amp": "&", "lt": "<", "gt": ">"},
    ascii_folds={"ï": "i", "é": "e", "ß": "ss", "’": "'"},
    contractions={"don't": "do not", "won't": "will not", "ma'am": "madam"},
    stop_words=frozenset("the of it do not will i n't".split()),
    lemmas={
        "stories": "story",
        "copies": "copy",
        "pages": "page",
        "u": "-PRON-",
        "its": "it",
        "ebooks": "e-book",
    },
)


def create_text_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def assert_expression_results(spark, expression, expected):
    assert (
        dict(create_text_df(spark, expected).select("text", expr(expression)).collect())
        == expected
    )


CLEANING_CASES = {
    None: None,
    "": "",
    "The 42 of it!": "",
    "<b>Great</b>plot, not five stories!": "Great plot story",
    "un<i>believ</i>able": "un believ able",
    "3 < 5 stars > none": "stars none",
    "<!-- ad --><script>track(0)</script>": "ad track",
    "naïve café Straße": "naive cafe Strasse",
    "line\\nbreak": "line nbreak",
    "ma’am it won’t drag": "madam drag",
    "ma'am, o'clock": "ma am clock",
    "Don't buy": "buy",
    "see https://example.com/b?id=7 www.example.org": "see",
    "five copies, 1,000 pages, 3/4 read": "copy page read",
    "B2B mp3 x9": "BB mp",
    "well-written Book book": "well written Book book",
    "u its ebooks": "u it ebook",
    "word " * 30_000 + "end": "word " * 30_000 + "end",
}


def test_clean_text(spark):
    assert (
        dict(
            TextCleaner(LEXICON)
            .clean_text(create_text_df(spark, CLEANING_CASES), "text", "cleaned")
            .collect()
        )
        == CLEANING_CASES
    )


def test_cleaner_joins_lemma_table_too_large_to_inline(spark, configure):
    configure(INLINE_BYTES.setting, 40)
    lexicon = dataclasses.replace(
        LEXICON, lemmas=spark.createDataFrame(list(LEXICON.lemmas.items()))
    )
    cleaned_rows = (
        TextCleaner(lexicon)
        .clean_text(
            create_text_df(spark, [*CLEANING_CASES, *CLEANING_CASES]), "text", "cleaned"
        )
        .collect()
    )
    assert len(cleaned_rows) == 2 * len(CLEANING_CASES)
    assert dict(cleaned_rows) == CLEANING_CASES


def test_sql_function_matches_cleaner_and_can_be_reregistered(spark):
    TextCleaner(Lexicon()).register(spark, "tidy")
    TextCleaner(LEXICON).register(spark, "tidy")
    assert_expression_results(spark, "tidy(text)", CLEANING_CASES)


def test_options_keep_negations_and_decode_escapes(spark):
    cleaner = TextCleaner(
        LEXICON, CleaningSettings(decode_escapes=True, keep_negations=True)
    )
    expected = {
        "I don't like it": "not like",
        r"caf\xe9\nbar": "cafe bar",
        r"caf\xe9 \xZ": "caf xe xZ",
    }
    assert (
        dict(
            cleaner.clean_text(
                create_text_df(spark, expected), "text", "cleaned"
            ).collect()
        )
        == expected
    )


def test_clean_reviews_propagates_nulls_and_returns_empty_token_for_empty_text(spark):
    raw_df = spark.createDataFrame(
        [(1, None, "good"), (2, "good", None), (3, "", ""), (4, "", "good")],
        "review_id long, review_headline string, review_body string",
    )
    assert dict(TextCleaner(LEXICON).clean_reviews(raw_df).collect()) == {
        1: None,
        2: None,
        3: [""],
        4: ["good"],
    }


def test_html_to_text(spark):
    expected = {
        "<p></p>": "",
        "a<br\n/> b <unclosed": "a  b <unclosed",
        "&amp;lt; &lt;b&gt;": "&lt; <b>",
        "&#65;&#x0042;&#X43;&#x1F600;": "ABC😀",
        "&amp &AMP; &#0; &#xD800; &#1114112; &;": "&amp &AMP; &#0; &#xD800; &#1114112; &;",
        "&am<i>p;": "&am p;",
        "a > b <c <!-- d <e": "a > b <c   d <e",
        "<b>a</b><c": "a <c",
    }
    assert_expression_results(
        spark, text_rules.html_to_text("text", LEXICON.html_entities), expected
    )


def test_strip_markup_handles_many_unclosed_tags_in_linear_time(spark):
    start = time.monotonic()
    assert_expression_results(
        spark, text_rules.strip_markup("text"), {"<b>" + "<a" * 200_000: "<a" * 200_000}
    )
    assert time.monotonic() - start < 30


def test_try_decode_escapes(spark):
    expected = {
        r"a\tb\\n\q\"": 'a\tb\\n\\q"',
        r"\101\1011\x41\U0001F600": "AA1A😀",
        "joined\\\nline": "joinedline",
        r"\n\x4": None,
        r"\U0000D800": None,
        r"\U00110000": None,
        "end\\": None,
    }
    assert_expression_results(spark, text_rules.try_decode_escapes("text"), expected)


def test_tokenize(spark):
    expected = {
        "Don't re-read": ["Do", "n't", "re", "-", "read"],
        "it's 1,000.5, see a-b.com/x, ok": [
            "it",
            "'s",
            "1,000.5",
            ",",
            "see",
            "a-b.com/x,",
            "ok",
        ],
        "snake_case a.comb": ["snake", "_", "case", "a", ".", "comb"],
        " \t\x0b\n": [],
    }
    assert_expression_results(spark, token_rules.tokenize("text"), expected)


def test_map_lookup_and_literal_escape_special_characters(spark):
    keys = [
        "",
        "'",
        '"',
        "\\",
        "${spark.app.name}",
        "\n",
        "😀",
        "%",
        "{x}",
        "\\u0041",
        "long" * 20_000,
    ]
    entries = {key: f"<{key}>" for key in keys}
    assert_expression_results(
        spark, map_lookup("text", entries), {**entries, "absent": None, None: None}
    )
    assert list(spark.range(1).selectExpr(*map(literal, entries)).first()) == list(
        entries
    )


def test_default_word_lists_clean_english_text(spark, tmp_path):
    write_default_word_lists(spark, str(tmp_path))
    expected = {
        "It’s a na&iuml;ve Straße, I can't &amp; won't say": "naive Strasse say",
        "Wouldn't stories": "stories",
    }
    cleaner = TextCleaner(load_lexicon(spark, str(tmp_path)))
    assert (
        dict(
            cleaner.clean_text(
                create_text_df(spark, expected), "text", "cleaned"
            ).collect()
        )
        == expected
    )


def test_only_lemmas_may_exceed_inline_limit(spark, small_folder, configure):
    configure(INLINE_BYTES.setting, 10_000)
    assert load_lexicon(spark, small_folder).lemmas.columns == ["form", "lemma"]
    configure(INLINE_BYTES.setting, 10)
    with pytest.raises(ValueError, match="stop_words"):
        load_lexicon(spark, small_folder)


def test_cleaning_plan_is_single_pruned_scan_without_python_udfs_or_shuffle(
    spark, small_folder
):
    cleaned_df = TextCleaner(LEXICON).clean_reviews(
        read_table(spark, small_folder, "raw_reviews")
    )
    plan = get_physical_plan(cleaned_df.select("review_body_clean"))
    assert "ReadSchema: struct<review_headline:string,review_body:string>" in plan
    assert not any(
        node in plan for node in ("Exchange", "Python", "Arrow", "Join", "from_json")
    )


@pytest.mark.parametrize(
    "query",
    [
        text.clean_keeping_negation,
        text.drop_numbers,
        text.drop_urls,
        text.token_loss_by_rule,
        reviews.split_summary,
        vocabulary.vocabulary_after_edits,
        vocabulary.unknown_words_by_month,
    ],
)
def test_optimizer_does_not_duplicate_tokenizer_expression(spark, odd_folder, query):
    assert get_physical_plan(query(spark, odd_folder)).count("(?:s|m|d|ll|re|ve)") == 1
