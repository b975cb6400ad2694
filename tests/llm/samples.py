"""Small test corpora. All texts are synthetic, including the malformed ones."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

_DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
_CONFLICTING_COLUMN_NAMES = (
    "anchor base block cluster component_id count data decoded digest draw head ids leader length n_tokens "
    "original others parent payload position predicted row score shard size spans start statistics vector windows "
    "word _salt odd.name"
).split()


def generate_text(seed, n_words):
    """Generate sentences of random words, with little vocabulary overlap between seeds."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioubcdfghlmnprst", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (index % 12 == 11) for index, word in enumerate(words))


def replace_random_words(text, n_edits, seed):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(seed)
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(32):x}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "ONE",
    "two words",
    "it's we've  I'LL 'd ''s don't\r\n\r\n  indented\u00a0\u0085x \x1c 12,345.6 ½ <|endoftext|> \x00",
    "naïve café ΟΔΟΣ 東京都に行きます。 🙂🙂 e\u0301 " * 9,
    "a" * 5000,
    "ha " * 700,
    generate_text(1, 300),
    generate_text(1, 300),
    replace_random_words(generate_text(1, 300), 2, 0),
    generate_text(2, 25_000),
    None,
    "",
]
# The texts that remain after the corpus-wide operators deduplicate EDGE_CASE_ROWS by id.
EDGE_CASE_TEXTS_BY_ID = {
    doc_id - 2: text for doc_id, text in enumerate(EDGE_CASE_TEXTS)
} | {1 << 62: "zebra " + generate_text(3, 40)}
EDGE_CASE_ROWS = [
    *(
        (doc_id, text, None if doc_id % 3 == 0 else f"source{doc_id % 4}")
        for doc_id, text in EDGE_CASE_TEXTS_BY_ID.items()
    ),
    (8, EDGE_CASE_TEXTS_BY_ID[8], "source0"),
    (1 << 62, "another text under the same id", "source0"),
    (None, generate_text(4, 40), "source1"),
    (None, None, None),
]


def create_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(_DOCUMENTS_SCHEMA.names, row)) for row in rows], _DOCUMENTS_SCHEMA
        )
    )


def with_conflicting_columns(rows):
    """Add columns whose names collide with the operators' own columns."""
    return rows.withColumns({name: lit(name) for name in _CONFLICTING_COLUMN_NAMES})
