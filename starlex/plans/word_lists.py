"""Default English word lists for teams that do not have their own yet."""

import html.entities
import unicodedata

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from starlex.sources import files
from starlex.sources.tables import SCHEMAS, table_path

# Letters and punctuation that Unicode normalization does not decompose into ASCII.
_ASCII_FOLD_OVERRIDES = {
    **{
        "ß": "ss",
        "Æ": "AE",
        "æ": "ae",
        "Œ": "OE",
        "œ": "oe",
        "Ø": "O",
        "ø": "o",
        "Ł": "L",
        "ł": "l",
    },
    **{"‘": "'", "’": "'", "“": '"', "”": '"', "–": "-", "—": "--"},
}
# Latin letters, general punctuation, and Latin ligatures.
_ASCII_FOLD_RANGES = (
    range(0xA0, 0x250),
    range(0x1E00, 0x1F00),
    range(0x2000, 0x2070),
    range(0xFB00, 0xFB07),
)

# Verbs that take "n't", then the other clitics, each mapped to its expansion and the words it attaches to.
_AUXILIARIES = (
    "do does did is are was were has have had could should would must might need"
)
_CLITICS = {
    "'m": ("am", "I"),
    "'re": ("are", "you we they"),
    "'s": ("is", "he she it that there what who"),
    "'ve": ("have", "I you we they could should would"),
    "'ll": ("will", "I you he she it we they"),
    "'d": ("would", "I you he she it we they"),
}
_IRREGULAR_CONTRACTIONS = {
    "can't": "can not",
    "won't": "will not",
    "shan't": "shall not",
    "let's": "let us",
}


def write_default_word_lists(spark: SparkSession, output: str) -> DataFrame:
    """Write the cleaner's five word lists, built from public standards and English grammar, and return their sizes.

    The lemma table is left empty so that users can populate it from a dictionary of their choice.
    """
    entities = {name.rstrip(";"): char for name, char in html.entities.html5.items()}
    stop_words = {
        *StopWordsRemover.loadDefaultStopWords("english"),
        *_CLITICS,
        "n't",
        "ca",
        "wo",
    }
    word_lists = {
        "html_entities": entities.items(),
        "ascii_folds": _build_ascii_folds().items(),
        "contractions": _build_contractions().items(),
        "stop_words": [(word,) for word in stop_words],
        "lemmas": [],
    }
    for name, rows in word_lists.items():
        files.replace(
            spark.createDataFrame(sorted(rows), SCHEMAS[name]).coalesce(1),
            table_path(output, name),
        )
    return spark.createDataFrame(
        [(name, len(rows)) for name, rows in word_lists.items()],
        "list string, entries int",
    )


def _build_ascii_folds() -> dict[str, str]:
    chars = (
        chr(code_point)
        for code_range in _ASCII_FOLD_RANGES
        for code_point in code_range
    )
    folds = {
        char: unicodedata.normalize("NFKD", char).encode("ascii", "ignore").decode()
        for char in chars
    }
    return {
        char: replacement for char, replacement in folds.items() if replacement
    } | _ASCII_FOLD_OVERRIDES


def _build_contractions() -> dict[str, str]:
    negations = {f"{verb}n't": f"{verb} not" for verb in _AUXILIARIES.split()}
    clitic_forms = {
        host + clitic: f"{host} {expansion}"
        for clitic, (expansion, hosts) in _CLITICS.items()
        for host in hosts.split()
    }
    return negations | clitic_forms | _IRREGULAR_CONTRACTIONS
