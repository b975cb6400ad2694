"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Vectors with the same label are hash-partitioned into shards of bounded size, and every shard is queried with all of
them. Cosine similarity is symmetric, so each pair of shards is compared only once. Tasks emit link counts and a
spanning forest instead of the matching pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from starlex.kernels.arrays import list_lengths, to_matrix, normalize_rows
from starlex.llm.components import (
    connected_components,
    label_components,
    with_component_id,
)
from starlex.llm.hnsw import build_graph
from starlex.llm.range_search import RangeSearch
from starlex.llm.rows import deduplicate_by_id
from starlex.operators.rows import salted_join_by_count
from starlex.runtime import ScratchSpace, materialize, get_shuffle_partitions

_NODES_SCHEMA = "space string, shards bigint, shard bigint, vec_id bigint, copies bigint, vector array<double>"
_SEARCH_RESULTS_SCHEMA = "node bigint, parent bigint, n_links bigint, recall double"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for the HNSW indexes and their recall audit.

    ``beam`` is the initial search beam width, and ``degree`` is the number of neighbours linked to each new node.
    """

    shard_rows: int = 20_000
    degree: int = 16
    build_beam: int = 48
    beam: int = 16
    min_recall: float = 0.99

    def __post_init__(self) -> None:
        if (
            min(self.shard_rows, self.degree - 1, self.build_beam, self.beam) < 1
            or not 0 <= self.min_recall <= 1
        ):
            raise ValueError(
                "sizes must be positive, degree at least 2, and min_recall between 0 and 1"
            )


def _normalize_vectors(nodes: pa.Table) -> np.ndarray:
    """Return unit vectors. Each vector is rescaled first so that squaring a large component cannot overflow."""
    vectors = to_matrix(nodes["vector"])
    return normalize_rows(vectors / np.abs(vectors).max(axis=1, keepdims=True))


def _index_shard(shard: pa.Table, settings: IndexSettings) -> pa.Table:
    """Build a shard's HNSW graph, adding each node's index (``number``) and per-layer adjacency lists (``links``)."""
    shard = shard.sort_by("digest").drop_columns("digest")
    graph = build_graph(
        _normalize_vectors(shard).astype(np.float32),
        settings.degree,
        settings.build_beam,
    )
    links = [
        [layer[node] for layer in graph.layers if node < len(layer)]
        for node in range(shard.num_rows)
    ]
    numbered = shard.append_column("number", pa.array(np.arange(shard.num_rows)))
    return numbered.append_column(
        "links", pa.array(links, pa.list_(pa.list_(pa.int32())))
    )


def _query_shard(
    shard_pair: pa.Table, threshold: float, settings: IndexSettings
) -> pa.Table:
    """Query the higher-numbered shard's index with the other shard's vectors, or a self-paired shard with its own."""
    shard_pair = shard_pair.sort_by([("shard", "descending"), ("number", "ascending")])
    indexed = shard_pair.filter(pc.field("shard") == pc.field("indexed"))
    ids = shard_pair["vec_id"].to_numpy()
    copies = shard_pair["copies"].to_numpy()
    vectors = _normalize_vectors(shard_pair)
    is_self_join = shard_pair["indexed"][0] == shard_pair["querying"][0]
    first_query = 0 if is_self_join else indexed.num_rows
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    recall = 1.0
    if indexed.num_rows and first_query < len(ids):
        layer_counts = list_lengths(indexed["links"])
        layers = [
            to_matrix(
                pc.list_element(indexed["links"].filter(layer_counts > level), level)
            )
            for level in range(layer_counts.max())
        ]
        search = RangeSearch(
            vectors[: indexed.num_rows], layers, threshold, settings.beam
        )
        recall = search.audit(vectors[first_query:], settings.min_recall)
        for query_slice, nodes, is_linked in (
            search.own_links() if is_self_join else search.links(vectors[first_query:])
        ):
            queries = first_query + query_slice.start + np.arange(len(is_linked))
            n_links[queries] += is_linked @ copies[nodes]
            if not is_self_join:
                n_links[nodes] += copies[queries] @ is_linked
            rows, columns = np.nonzero(
                is_linked & (roots[queries, None] != roots[nodes])
            )
            roots = label_components(
                len(ids), roots[queries[rows]], roots[nodes[columns]]
            )[roots]
    results = pa.table(
        {
            "node": ids,
            "parent": ids[roots],
            "n_links": n_links,
            "recall": np.full(len(ids), recall),
        }
    )
    return results if is_self_join else results.filter(n_links > 0)


def _find_similar_vectors(
    distinct_vectors: DataFrame,
    threshold: float,
    settings: IndexSettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Search all shard pairs and return rows of ``_SEARCH_RESULTS_SCHEMA``.

    ``n_links`` counts links to other distinct vectors, each weighted by that vector's number of exact copies.
    """
    spaces = distinct_vectors.groupBy("space").count()
    spaces = scratch.store(
        spaces.withColumn("shards", ceil(col("count") / settings.shard_rows))
    )
    nodes = salted_join_by_count(
        distinct_vectors.withColumnRenamed("count", "copies"),
        spaces,
        ["space"],
        ["vec_id"],
    )
    shard = pmod(xxhash64("digest"), col("shards")).alias("shard")
    nodes = nodes.select(
        "space", "shards", shard, "vec_id", "copies", "vector", "digest"
    )

    # HNSW work is CPU-heavy for its data size, so set the partition count explicitly to prevent AQE coalescing.
    n_partitions = get_shuffle_partitions(distinct_vectors.sparkSession)
    shards = nodes.repartition(n_partitions, "space", "shard").groupBy("space", "shard")
    schema = f"{_NODES_SCHEMA}, number bigint, links array<array<int>>"
    graphs = scratch.store(
        shards.applyInArrow(lambda shard: _index_shard(shard, settings), schema)
    )

    shard_pairs = graphs.withColumn(
        "partner", explode(sequence(lit(0), col("shards") - 1))
    ).withColumns(
        {
            "querying": least("shard", "partner"),
            "indexed": greatest("shard", "partner"),
            "links": when(col("shard") >= col("partner"), col("links")),
        }
    )
    shard_pairs = shard_pairs.repartition(
        n_partitions, "space", "querying", "indexed"
    ).groupBy("space", "querying", "indexed")
    return scratch.store(
        shard_pairs.applyInArrow(
            lambda pair: _query_shard(pair, threshold, settings), _SEARCH_RESULTS_SCHEMA
        )
    )


def group_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Cluster ``embeddings`` (vec_id, embedding, label) by linking same-label pairs with cosine >= ``threshold``.

    Every link is verified in double precision, so there are no false positives. Links may be missed: each search is
    audited against brute force, and its beam is widened until recall reaches ``settings.min_recall``. The beam width
    does not cap a vector's links: if matches saturate the beam, the search falls back to a full scan of the shard for
    that vector. Identical vectors are indexed once and are always linked. A vector has no links if its label is null,
    or if it is null, all zeros or has any non-finite element. Vectors of different dimensions are never linked.
    Missing and duplicate ids are handled by ``deduplicate_by_id``.

    Returns vec_id, ``n_links``, ``component_id`` (the smallest id in the connected component), ``kept`` (whether the
    vector has that id) and ``audited_recall`` (the lowest recall among the searches in the vector's own shard and in
    the shards where it has links).
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    deduplicated = deduplicate_by_id(
        embeddings.select("vec_id", "embedding", "label"), "vec_id"
    )
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_vectors = deduplicated.filter(
        col("label").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    valid_vectors = valid_vectors.select(
        "vec_id",
        concat_ws(" ", size(vector), "label").alias("space"),
        vector.alias("vector"),
    )

    with ScratchSpace(embeddings.sparkSession) as scratch:
        digest = unhex(sha2(to_json(struct("space", "vector")), 256))
        valid_vectors = scratch.store(valid_vectors.withColumn("digest", digest))
        representative = F.min(struct("vec_id", "space", "vector")).alias("first")
        distinct_vectors = valid_vectors.groupBy("digest").agg(
            representative, count("*").alias("count")
        )
        distinct_vectors = scratch.store(
            distinct_vectors.select("digest", "first.*", "count")
        )
        search_results = _find_similar_vectors(
            distinct_vectors, threshold, settings, scratch
        )

        components = connected_components(
            search_results.select("node", "parent").filter("node != parent"), scratch
        )
        link_stats = search_results.groupBy(col("node").alias("vec_id"))
        link_stats = link_stats.agg(
            F.sum("n_links").alias("found"), F.min("recall").alias("audited_recall")
        )
        results = with_component_id(
            distinct_vectors.join(link_stats, "vec_id"), "vec_id", components
        )
        n_links = (col("found") + col("count") - 1).alias("n_links")
        results = scratch.store(
            results.select("digest", "count", n_links, "component_id", "audited_recall")
        )
        results = salted_join_by_count(
            valid_vectors.select("vec_id", "digest"), results, ["digest"], ["vec_id"]
        )

        component_id = coalesce("component_id", "vec_id")
        all_results = deduplicated.select("vec_id").join(results, "vec_id", "left")
        return materialize(
            all_results.select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == col("vec_id")).alias("kept"),
                "audited_recall",
            )
        )
