"""Generate small tables of edge cases. All data is synthetic, and the texts are deliberately malformed."""

import random
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from starlex.sources.tables import SCHEMAS, table_path

VECTOR_SIZE = 8

# Random texts concatenate these fragments, so that each cleaning rule is exercised on the output of every other.
FRAGMENTS = [
    *"<b> </b> <br/> <!-- --> <!DOCTYPE <a < > <3 </ <script> -- - -->-->".split(),
    *"&amp; &amp;lt; &lt;b&gt; &AMP; &amp &; & ; &#65; &#x41; &#X00041; &#0; &#00; &#55296; &#1114111;".split(),
    *"&#1114112; &#99999999999999999999; &#xFEFF; &#x1F600; &#x; &#233; &rsquo; &nbsp; &a.b; &#92;".split(),
    *r"\ \\ \n \t \q \x41 \x4 \u00e9 \u00e \uD800 \U0001F600 \U00110000 \UFFFFFFFF \0 \101 \7777 \8 \' \uFEFF".split(),
    *"é ß ’ ﬁ … 😀 漢 ${x} don't Don't don’t couldn't've can't n't n't_ 's 'll 'LL 'sx gonna ' _".split(),
    *"http://a.b/c https:// www. www.x a.com a.com/x, a.comb x-y.org .io http://plain".split(),
    *"1,000 3/4 2/3/19 7th 1. 42 mp3 B2B x9 Five twenty thirty . , / :".split(),
    *"the The not Never I thee books ebooks xs went ones plot good fiction fantasy".split(),
    *[" "] * 30,
    *[
        "\t",
        "\n",
        "\r\n",
        "\x0b",
        "\x0c",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        "\u2028",
        "e\u0301",
        "\\\n",
        "a" * 70,
    ],
]
WORDS = [
    *"book good plot story fiction Fiction fantasy history twin Twin double zero romance é ｚ 😀".split()
]
WORDS += [f"w{number}" for number in range(24)]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _arrow_type(type_name):
    return (
        pa.list_(_arrow_type(type_name[6:-1]))
        if type_name.startswith("array<")
        else _ARROW_TYPES[type_name]
    )


def write_rows(rows, schema, path):
    """Write rows (dicts, or tuples in column order) to a single Parquet file. Missing fields are null."""
    arrow_schema = pa.schema(
        [
            (name, _arrow_type(type_name))
            for name, type_name in map(str.split, schema.split(", "))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_edge_case_tables(folder, seed=7):
    rng = random.Random(seed)
    tables = {
        "html_entities": {
            "amp": "&",
            "lt": "<",
            "gt": ">",
            "rsquo": "’",
            "nbsp": "\xa0",
            "a.b": "${y}\\",
        }.items(),
        "ascii_folds": {
            "é": "e",
            "ß": "ss",
            "’": "'",
            "ﬁ": "fi",
            "…": "...",
            "\xa0": " ",
            "😀": ":)",
        }.items(),
        "contractions": [
            ("don't", "do not"),
            ("couldn't've", "couldn't have"),
            ("couldn't", "x"),
            ("gonna", "go to"),
        ],
        "stop_words": [(word,) for word in "the not never n't 's do to go i".split()],
        "lemmas": [
            *[
                ("I", "-PRON-"),
                ("thee", "-PRON-"),
                ("'ll", "-PRON-"),
                ("books", "book"),
                ("ebooks", "e-book"),
            ],
            *[
                ("xs", "x"),
                ("went", "go"),
                ("ones", "one"),
                ("book", "tome"),
                ("&", "and"),
                ("2/3/19", "some day"),
            ],
        ],
        "raw_reviews": _generate_raw_reviews(rng),
        "review_edits": _generate_review_edits(rng),
        "token_reviews": _generate_token_reviews(rng),
        "score_log": _generate_score_log(rng),
        "word_probes": _generate_word_probes(rng),
        "word_vectors": _generate_word_vectors(rng),
        "rating_models": [
            _generate_network_row("plain", 5, 0),
            _generate_network_row("layered", 9, 3),
        ],
    }
    for name, rows in tables.items():
        write_rows(rows, SCHEMAS[name], table_path(folder, name))


def _random_text(rng, max_fragments):
    if rng.random() < 0.1:
        return rng.choice([None, "", " \t\n", "\xa0"])
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(1, max_fragments)))


def _random_rating(rng):
    return rng.choice([None, 0, 6, 1, 1, 2, 3, 3, 4, 4, 5, 5, 5, 5, 5])


def _random_product_id(rng):
    return rng.choice(["007", "007", "007", "7", "K1", "k1", f"P{rng.randrange(30)}"])


def _random_review_content(rng):
    texts = {
        "product_title": _random_text(rng, 4),
        "review_headline": _random_text(rng, 3),
        "review_body": _random_text(rng, 25),
    }
    return {
        "product_id": _random_product_id(rng),
        **texts,
        "star_rating": _random_rating(rng),
    }


def _random_timestamp(rng):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(
        hours=12 * rng.randrange(6), microseconds=-rng.randrange(2)
    )


def _with_duplicates(rng, rows):
    rows = [*rows, *rng.choices(rows, k=len(rows) // 10), *[rows[0]] * (len(rows) // 2)]
    rng.shuffle(rows)
    return rows


def _generate_raw_reviews(rng):
    review_dates = [
        None,
        date(2016, 1, 31),
        date(2016, 2, 1),
        date(2016, 2, 29),
        date(2023, 12, 31),
    ]
    rows = [
        {
            "review_id": review_id,
            **_random_review_content(rng),
            "review_date": rng.choice(review_dates),
        }
        for review_id in range(-3, 1200)
    ]
    empty_review = {
        "review_id": 2**62,
        "product_id": "0",
        "review_headline": "",
        "review_body": "",
        "star_rating": -1,
    }
    return _with_duplicates(
        rng, [*rows, {**empty_review, "review_date": date(2020, 5, 5)}]
    )


def _generate_review_edits(rng):
    rows = []
    for edit_id in rng.sample(range(1000), 300):
        withdrawn = rng.random() < 0.25
        review_id = rng.choice([5, rng.randrange(60), rng.randrange(5000, 5040)])
        edit = {
            "edit_id": edit_id,
            "review_id": review_id,
            "edited_at": _random_timestamp(rng),
            "withdrawn": withdrawn,
        }
        rows.append(edit if withdrawn else edit | _random_review_content(rng))
    return _with_duplicates(rng, rows)


def _generate_token_reviews(rng):
    def random_tokens():
        if rng.random() < 0.15:
            return rng.choice([None, [], [""], ["zero"], ["unheard"]])
        return rng.choices(
            [*WORDS, "", "novel", "a b", f"rare{rng.randrange(99)}"],
            k=rng.randint(1, 23),
        )

    splits = ["train"] * 5 + ["test"]
    rows = [
        (
            review_id,
            _random_product_id(rng),
            None,
            random_tokens(),
            _random_rating(rng),
            rng.choice(splits),
        )
        for review_id in range(400)
    ]
    return [
        *rows,
        (400, "0", "", None, 3, "validation"),
        (401, "0", "", [""], None, "validation"),
    ]


def _generate_score_log(rng):
    def random_prediction():
        return rng.choice(
            [
                None,
                float("nan"),
                float("inf"),
                float("-inf"),
                -0.5,
                0.5,
                2.5,
                3.5,
                7.0,
                rng.random() * 6,
            ]
        )

    def random_review_id():
        return rng.choice([5, 99_999, rng.randrange(200)])

    rows = [
        (
            score_id,
            random_review_id(),
            rng.choice("aAb"),
            _random_timestamp(rng),
            _random_rating(rng),
            random_prediction(),
        )
        for score_id in range(900)
    ]
    rows += [
        (900, 1, "unusable", _random_timestamp(rng), None, 1.0),
        (901, 1, "c", _random_timestamp(rng), 2, 4.5),
    ]
    return _with_duplicates(rng, rows)


def _generate_word_probes(rng):
    def random_words():
        return rng.choice(
            [
                None,
                [],
                ["unheard"],
                *(rng.choices(WORDS[:14], k=size) for size in (1, 1, 2, 2, 3)),
            ]
        )

    return [(probe_id, random_words(), random_words()) for probe_id in range(120)]


def _generate_word_vectors(rng):
    vectors = dict(
        zip(
            WORDS,
            np.random.default_rng(1)
            .normal(size=(len(WORDS), VECTOR_SIZE))
            .astype(np.float32),
        )
    )
    vectors["twin"] = vectors["Twin"] = vectors["ｚ"] = vectors["😀"] = vectors[
        "fiction"
    ]
    vectors["double"] = 2 * vectors["fantasy"]
    vectors["zero"] = vectors["romance"] = np.zeros(VECTOR_SIZE, np.float32)
    rows = [(word, index, vectors[word]) for index, word in enumerate(WORDS)]
    rng.shuffle(rows)
    return rows


def _generate_network_row(name, width, hidden_units, lstm_units=4):
    def random_weights(*shape):
        return np.random.default_rng([width, *shape]).normal(0, 0.6, shape).tolist()

    hidden_weights = (
        (random_weights(lstm_units, hidden_units), random_weights(hidden_units))
        if hidden_units
        else ([], None)
    )
    gate_weights = (
        random_weights(VECTOR_SIZE, 4 * lstm_units),
        random_weights(lstm_units, 4 * lstm_units),
        random_weights(4 * lstm_units),
    )
    return (
        name,
        width,
        *gate_weights,
        *hidden_weights,
        random_weights(hidden_units or lstm_units),
        0.2,
    )
