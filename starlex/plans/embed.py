"""Jobs that train word vectors on the stored training split.

Each job keeps its last two checkpoints next to its output, in ``<output>.progress``. An interrupted job resumes from
there when rerun with the same reviews and settings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    lit,
    sort_array,
    struct,
)

from starlex.operators.similarity import find_similar_words
from starlex.operators.vocabulary import count_words
from starlex.operators.word2vec import continue_training, fit_word_vectors
from starlex.operators.word_model import WordModel
from starlex.settings import Settings
from starlex.sources import files
from starlex.sources.models import load_word_model, save_word_model
from starlex.sources.splits import SplitSource, get_split_paths, read_split


def _get_progress_path(output: str) -> str:
    return f"{output.rstrip('/')}.progress"


def train_word_vectors_until(
    spark: SparkSession,
    splits: SplitSource,
    output: str,
    settings: Settings = Settings(),
    stop_after: int | None = None,
) -> WordModel:
    """Advance the ``train_word_vectors`` run up to ``stop_after`` passes and return the checkpointed model."""
    for write_path in (output, _get_progress_path(output)):
        files.require_no_path_overlap(spark, write_path, *get_split_paths(splits))
    return fit_word_vectors(
        read_split(spark, splits, "train"),
        settings.word2vec,
        _get_progress_path(output),
        stop_after,
    )


def train_word_vectors(
    spark: SparkSession,
    splits: SplitSource,
    output: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train and save a word model. Return the reloaded vectors, with the genre words' neighbours as a spot check."""
    save_word_model(train_word_vectors_until(spark, splits, output, settings), output)
    vectors_df = load_word_model(spark, output).vectors
    ranked_neighbours = sort_array(collect_list(struct("place", "word", "score")))
    neighbours_df = (
        find_similar_words(vectors_df)
        .groupBy("probe")
        .agg(ranked_neighbours["word"], ranked_neighbours["score"])
    )
    return vectors_df.join(
        broadcast(neighbours_df.toDF("word", "neighbours", "scores")), "word", "left"
    )


def fine_tune_word_vectors(
    spark: SparkSession,
    word_model: str,
    splits: SplitSource,
    output: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Fine-tune a saved model and write it to ``output``. Return the vectors with each word's ``new_occurrences``.

    The vocabulary and indexes are unchanged, so previously encoded sequences remain valid.
    """
    for write_path in (output, _get_progress_path(output)):
        files.require_no_path_overlap(
            spark, write_path, word_model, *get_split_paths(splits)
        )
    train_df = read_split(spark, splits, "train")
    tuned_model = continue_training(
        load_word_model(spark, word_model),
        train_df,
        settings.word2vec,
        _get_progress_path(output),
    )
    save_word_model(tuned_model, output)
    joined_df = load_word_model(spark, output).vectors.join(
        count_words(train_df), "word", "left"
    )
    return joined_df.select(
        "word",
        "word_index",
        coalesce("occurrences", lit(0)).alias("new_occurrences"),
        "vector",
    )
