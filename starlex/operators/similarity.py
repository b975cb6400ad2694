"""Word similarity, word analogy and product similarity search."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    sha2,
    struct,
    to_json,
    unhex,
)

from starlex.kernels.arrays import Embedding, to_list_array
from starlex.kernels.similarity import ANALOGY_EPSILON, Candidates, match_analogies
from starlex.operators.approximate import find_approximate_neighbours
from starlex.operators.features import product_vectors
from starlex.operators.neighbours import (
    find_exact_neighbours,
    to_points,
    find_query_neighbours,
    searcher,
)
from starlex.operators.rows import salted_join_by_count
from starlex.operators.word_model import WordModel
from starlex.runtime import checkpoint, materialize, repartition_if_small

# Book genres used to spot-check a word model.
GENRES = ("fiction", "fantasy", "romance", "religion", "history")


def find_similar_words(
    vectors: DataFrame, query_words: Sequence[str] = GENRES, places: int = 5
) -> DataFrame:
    """Find the words most similar to each of a few query words, scored as an analogy with one positive word."""
    points = to_points(vectors, "word")
    queries = points.filter(col("key").isin(*query_words)).toArrow()
    score = (1 + col("score")) / 2 / (1 + ANALOGY_EPSILON)
    matches = find_query_neighbours(queries, points, places)
    return matches.withColumn("score", score).toDF("probe", "place", "word", "score")


def find_word_neighbours(
    vectors: DataFrame, places: int = 5, recall: float | None = None
) -> DataFrame:
    """Find the nearest neighbours of every word. The search is approximate if ``recall`` is given, otherwise exact."""
    points = to_points(vectors, "word")
    matches = (
        find_exact_neighbours(points, places)
        if recall is None
        else find_approximate_neighbours(points, places, recall)
    )
    return matches.toDF("word", "place", "neighbour", "cosine")


def _attach_request_vectors(requests: pa.Table, embedding: Embedding) -> pa.Table:
    """Attach word vectors to each request, dropping requests with an out-of-vocabulary word or a zero vector."""
    word_ids = embedding.rows_of(requests["tokens"])
    known_ids = word_ids.keep(word_ids.values >= 0)
    nonzero_ids = known_ids.keep(embedding.matrix[known_ids.values].any(axis=1))
    valid_rows = np.flatnonzero(nonzero_ids.lengths == word_ids.lengths)
    requests = requests.take(valid_rows)
    word_ids = word_ids.take(valid_rows)
    offsets = pa.array(np.append(word_ids.starts, len(word_ids.values)), pa.int32())
    vectors = pa.ListArray.from_arrays(
        offsets, to_list_array(embedding.matrix[word_ids.values])
    )
    return pa.table(
        {
            "key": requests["key"],
            "positives": requests["positives"],
            "words": requests["tokens"],
            "vectors": vectors,
        }
    )


def _answer(requests: DataFrame, words: WordModel, places: int) -> DataFrame:
    """Score analogy requests. With a broadcast model, lookup and scoring share one pass; otherwise they are separate."""
    if not words.is_broadcast:
        schema = "key binary, positives int, words array<string>, vectors array<array<float>>"
        search = searcher(to_points(words.vectors, "word"), places, match_analogies)
        return search(words.map_batches(requests, _attach_request_vectors, schema))

    def score_batches(
        batches: Iterable[pa.Table], embedding: Embedding
    ) -> Iterator[pa.Table]:
        points = pa.table(
            {"key": embedding.words, "vector": to_list_array(embedding.matrix)}
        )
        candidates = Candidates.of(points.filter(embedding.matrix.any(axis=1)))
        for batch in batches:
            if (valid_requests := _attach_request_vectors(batch, embedding)).num_rows:
                yield match_analogies(valid_requests, candidates, places)

    return words.map_shards(
        requests,
        score_batches,
        "query binary, place int, neighbour string, score double",
    )


def solve_word_analogies(
    requests: DataFrame, words: WordModel, places: int = 5
) -> DataFrame:
    """Find the words most similar to each request's ``positive_words`` and least similar to its ``negative_words``.

    A request returns no rows if it has no positive word, or contains a word that is out of vocabulary or has a zero
    vector. Duplicate requests are scored only once.
    """
    queries = requests.filter(array_size("positive_words") > 0).select(
        "probe_id",
        array_size("positive_words").alias("positives"),
        concat("positive_words", coalesce("negative_words", array())).alias("tokens"),
    )
    queries = queries.withColumn(
        "key", unhex(sha2(to_json(struct("positives", "tokens")), 256))
    )
    distinct_queries = materialize(
        queries.groupBy("key", "positives", "tokens").count()
    )
    matches = _answer(repartition_if_small(distinct_queries), words, places).toDF(
        "key", "place", "word", "score"
    )
    answers = matches.groupBy("key").agg(
        collect_list(struct("place", "word", "score")).alias("answers")
    )
    answers = materialize(answers.join(distinct_queries.select("key", "count"), "key"))
    results = salted_join_by_count(
        queries.select("probe_id", "key"), answers, ["key"], ["probe_id"]
    )
    return results.select("probe_id", inline("answers"))


def find_similar_products(
    reviews: DataFrame, words: WordModel, places: int = 5, recall: float = 0.9
) -> DataFrame:
    """Find each product's approximate nearest neighbours by the mean word vector of its reviews."""
    # Single precision is sufficient for cosine similarity and halves the shuffle size of the search.
    products = checkpoint(
        product_vectors(reviews, words).withColumn(
            "vector", col("vector").cast("array<float>")
        )
    )
    matches = find_approximate_neighbours(
        to_points(products, "product_id"), places, recall
    )
    return (
        matches.toDF("product_id", "place", "neighbour_id", "cosine")
        .join(products.select("product_id", "known_tokens"), "product_id")
        .select("product_id", "place", "known_tokens", "neighbour_id", "cosine")
    )
