"""Near-duplicate embedding detection using a sharded, flat nearest-neighbour graph with robust pruning.

1. Deduplicate identical vectors into nodes. Assign each node to several nearest clusters, so that clusters overlap.
2. Split each cluster into one or more shards, depending on its size. Build a graph per shard, then merge each node's
   adjacency lists across its shards.
3. Run a range search for every node in every shard of its clusters. The entry points are the medoid and, in the node's
   own shard, the node itself. The search expands while it finds nodes in range. Verify candidates in double precision.
4. Audit recall by comparing random nodes with all others by brute force, until enough of them have links that only the
   search can find. If recall is too low, retry the search with more overlap and a wider beam.

A search returns link counts and spanning stars, never the pairs. A large group of near-duplicates would still take
quadratic work, so the nodes within half the threshold angle of the group's centroid form a core. They are all linked to
each other by the triangle inequality, and are only searched by nodes outside the core.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from railtally.llm.components import connected_components, spanning_stars
from railtally.llm.frames import (
    BatchIterator,
    sample_by_hash,
    map_batches,
    map_groups,
    materialize,
)
from railtally.llm.vector_graph import RangeSearch, edges_to_graph, build_graph, medoid
from railtally.llm.vectors import (
    group_by_length,
    cosine_similarities,
    k_means,
    to_matrix,
    nearest_clusters,
    project_vectors,
    l2_normalize,
)
from railtally.llm.words import lengths_to_offsets
from railtally.operators.relational import create_local_df
from railtally.runtime import broadcast_if_small

MIN_COSINE = 0.95

# The search runs in single precision and also traverses nodes slightly below the similarity threshold.
_SEARCH_SLACK = 0.01
_QUERY_BATCH_SIZE = 256
_MAX_BATCH_ROWS = 1024
# Number of sampled vectors tried as core seeds; enough to detect any near-duplicate group holding 2% of the rows.
_CORE_PROBES = 256
_NO_CORE = -1
_SEARCH_RESULT_SCHEMA = "node long, n_links long, root long"


class LowRecallError(RuntimeError):
    """Raised when recall against the brute-force audit is still too low after the last retry."""


@dataclass(frozen=True)
class GraphSettings:
    """Settings for graph construction, search and the recall audit. ``training_rows`` caps the clustering sample.

    The audit starts with about ``audit_rows`` non-core nodes and as many core nodes. It grows until
    ``audit_linked_rows`` non-core nodes have a link or none are left, so rarer links require more comparisons.
    """

    cluster_rows: int = 1024
    shard_rows: int = 4096
    overlap: int = 4
    degree: int = 12
    beam_width: int = 16
    training_rows: int = 20_000
    audit_rows: int = 2048
    min_recall: float = 0.95
    max_widenings: int = 3
    audit_linked_rows: int = 256


def embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: GraphSettings = GraphSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and the run's ``audited_recall`` for each row.

    Two rows are linked if the search finds the pair and their cosine similarity is at least ``min_cosine`` (inclusive).
    A connected component is identified by its smallest id, and the rows with that id are kept. Recall covers only links
    that require a search, not those between identical vectors or within a core. It is null if the audit found none.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are vectors of
    different dimensions. Duplicate rows link to each other. Null ids sort last. Other columns are ignored, and empty
    input returns no rows.
    """
    # Store and shuffle single-precision vectors as they are, and upcast them only inside the tasks.
    vector_type = (
        "array<float>"
        if dict(embeddings.dtypes)[vector_col] == "array<float>"
        else "array<double>"
    )
    rows = embeddings.select(
        embeddings[id_col].cast("long"), embeddings[vector_col].cast(vector_type)
    )
    is_valid_expr = "forall(vector, x -> coalesce(abs(x) < double('inf'), false)) AND exists(vector, x -> x != 0)"
    digest_expr = f"IF({is_valid_expr}, struct(xxhash64(vector) AS high, xxhash64(1, vector) AS low), NULL) AS digest"
    rows = materialize(
        rows.toDF("vec_id", "vector").selectExpr("*", digest_expr), "vectors"
    )
    nodes = rows.filter("digest IS NOT NULL").groupBy("digest", "vector")
    nodes = nodes.agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    nodes = materialize(
        nodes.selectExpr(
            "*", "digest.low AS lot", "monotonically_increasing_id() AS node"
        ),
        "nodes",
    )

    sample = (
        sample_by_hash(nodes, col("lot"), settings.training_rows, nodes.count())
        .select("vector")
        .toArrow()
    )
    for attempt in range(settings.max_widenings + 1):
        assignments = _assign_clusters(
            nodes, sample["vector"].combine_chunks(), min_cosine, settings
        )
        if not attempt:
            # Retries do not change the cores, so the audit sample can be reused across attempts.
            true_links = _build_audit_sample(assignments, min_cosine, settings)
        search_links = _search(
            *_build_shards(assignments, settings), min_cosine, settings
        ).withColumn("searched", lit(True))
        links = materialize(
            search_links.union(
                _count_core_links(assignments).withColumn("searched", lit(False))
            ),
            "finds",
        )
        recall = _compute_recall(links.filter("searched"), true_links)
        if recall is None or recall >= settings.min_recall:
            return _build_dedup_results(rows, nodes, links).withColumn(
                "audited_recall", lit(recall).cast("double")
            )
        settings = replace(
            settings, overlap=2 * settings.overlap, beam_width=2 * settings.beam_width
        )
    raise LowRecallError(f"The search found {recall:.1%} of the audited links.")


def _assign_clusters(
    nodes: DataFrame,
    training_vectors: pa.Array,
    min_cosine: float,
    settings: GraphSettings,
) -> DataFrame:
    """Assign each node its nearest ``clusters`` and its ``core``, if any.

    A cluster is a pair of centroids, one for each half of the projection. A few thousand centroids therefore define
    millions of clusters, and the cost of assigning a vector grows only with the square root of the cluster count.
    """
    n_nodes = nodes.count()
    codebook_size = math.ceil(
        math.sqrt(n_nodes * settings.overlap / settings.cluster_rows)
    )
    codebooks = [
        k_means(subvectors, codebook_size)
        for subvectors in np.hsplit(project_vectors(training_vectors), 2)
    ]
    min_core_samples = max(
        2, settings.cluster_rows / 2 * len(training_vectors) / max(n_nodes, 1)
    )
    core_centroids = _find_core_centroids(
        training_vectors, min_cosine, min_core_samples
    )
    # Cosine of half the threshold angle, plus a margin for rounding error.
    core_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9

    def assign_batches(batches: BatchIterator) -> BatchIterator:
        for batch in _split_batches(batches):
            dims = pc.list_value_length(batch["vector"]).to_numpy().astype(np.int64)
            clusters = nearest_clusters(
                project_vectors(batch["vector"]), codebooks, settings.overlap
            )
            core_ids = np.full(len(batch), _NO_CORE)
            for dim, (row_indices, vectors) in group_by_length(batch["vector"]).items():
                unit_vectors = l2_normalize(vectors)
                for core_id, centroid in enumerate(core_centroids):
                    if len(centroid) == dim:
                        core_ids[
                            row_indices[unit_vectors @ centroid >= core_cosine]
                        ] = core_id
            batch = batch.append_column(
                "clusters", _to_list_array(clusters + (dims[:, None] << 32))
            )
            yield batch.append_column("core", pa.array(core_ids))

    schema = f"node long, lot long, copies long, vector {dict(nodes.dtypes)['vector']}, clusters array<long>, core long"
    return materialize(
        map_batches(
            nodes.select("node", "lot", "copies", "vector"), assign_batches, schema
        ),
        "assigned",
    )


def _find_core_centroids(
    training_vectors: pa.Array, min_cosine: float, min_group_size: float
) -> list[np.ndarray]:
    """Return the normalised centroids of the large near-duplicate groups in a random sample."""
    centroids = []
    for row_indices, vectors in group_by_length(training_vectors).values():
        unit_vectors = l2_normalize(vectors)
        is_unassigned = np.ones(len(vectors), bool)
        for probe in np.flatnonzero(row_indices < _CORE_PROBES):
            in_group = is_unassigned & (
                unit_vectors @ unit_vectors[probe] >= min_cosine
            )
            if in_group.sum() >= min_group_size:
                centroids.append(
                    l2_normalize(unit_vectors[in_group].sum(axis=0, keepdims=True))[0]
                )
                is_unassigned &= ~in_group
    return centroids


def _count_core_links(assignments: DataFrame) -> DataFrame:
    """Count each node's links within its core without comparing any vectors."""
    members = assignments.filter(f"core != {_NO_CORE}").select("node", "copies", "core")
    cores = members.groupBy("core").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    return members.join(broadcast_if_small(cores, _CORE_PROBES), "core").selectExpr(
        "node", "rows - copies", "root"
    )


def _build_shards(
    assignments: DataFrame, settings: GraphSettings
) -> tuple[DataFrame, int]:
    """Return one row per node and shard, with the node's ``neighbours`` merged across shards, and the shard count.

    ``part`` numbers the shards within a cluster. The nodes of each core, like the non-core nodes, occupy the parts from
    ``first_part`` up to but excluding ``end_part``.
    """
    shard_ranges = (
        assignments.selectExpr("explode(clusters) AS cluster", "core")
        .groupBy("cluster", "core")
        .count()
    )
    n_parts_expr = f"ceil(count / {settings.shard_rows})"
    shard_ranges = shard_ranges.selectExpr(
        "cluster",
        "core",
        f"sum({n_parts_expr}) OVER (PARTITION BY cluster ORDER BY core) - {n_parts_expr} AS first_part",
        f"sum({n_parts_expr}) OVER (PARTITION BY cluster ORDER BY core) AS end_part",
        f"sum({n_parts_expr}) OVER (PARTITION BY cluster) AS parts",
    )
    shard_ranges = materialize(shard_ranges, "clusters")
    n_ranges, n_shards = shard_ranges.selectExpr(
        "count(*)", "coalesce(sum(end_part - first_part), 0)"
    ).first()

    def assign_shards(df: DataFrame) -> DataFrame:
        exploded = df.selectExpr("*", "explode(clusters) AS cluster")
        exploded = exploded.join(
            broadcast_if_small(shard_ranges, n_ranges), ["cluster", "core"]
        )
        return exploded.selectExpr(
            "*", "first_part + pmod(lot, end_part - first_part) AS part"
        )

    def build_adjacency_lists(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        graph = build_graph(
            l2_normalize(to_matrix(shard["vector"])).astype(np.float32), settings.degree
        )
        neighbours = np.where(graph >= 0, shard["node"].to_numpy()[graph], -1)
        return pa.table(
            {"node": shard["node"], "neighbours": _to_list_array(neighbours)}
        )

    members = assign_shards(assignments).select(
        "cluster", "part", "node", "lot", "vector"
    )
    adjacency = map_groups(
        members,
        ["cluster", "part"],
        n_shards,
        build_adjacency_lists,
        "node long, neighbours array<long>",
    )
    merged = adjacency.groupBy("node").agg(
        expr("array_distinct(flatten(collect_list(neighbours))) AS neighbours")
    )
    return assign_shards(assignments.join(merged.hint("merge"), "node")), n_shards


def _search(
    members: DataFrame, n_shards: int, min_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Return the number of linked rows and a connected ``root`` for each node and tile (pair of shards).

    Each shard is queried by its own nodes, and separately by those of each earlier shard in its cluster, unless both
    shards belong to the same core. A pair is counted for both nodes, but only in the first cluster they share.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by(
            [("part", "descending"), ("lot", "ascending")]
        ).combine_chunks()
        node_ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        roots = np.arange(len(node_ids))
        n_links = np.zeros(len(node_ids), np.int64)
        for query_idx, match_idx in _links_in_tile(
            tile, min_cosine, settings.beam_width
        ):
            np.add.at(
                n_links,
                np.append(query_idx, match_idx),
                copies[np.append(match_idx, query_idx)],
            )
            leaves, hubs = spanning_stars(
                np.append(query_idx, np.arange(len(node_ids))),
                np.append(match_idx, roots),
            )
            roots[leaves] = hubs
        return pa.table(
            {"node": node_ids, "n_links": n_links, "root": node_ids[roots]}
        ).filter(n_links > 0)

    other_parts_expr = f"filter(sequence(0, parts - 1), other -> core = {_NO_CORE} OR other < first_part OR other >= end_part)"
    tiles = members.selectExpr(
        "* EXCEPT (core, first_part, end_part, parts)",
        f"explode({other_parts_expr}) AS other",
    )
    tiles = tiles.selectExpr(
        "* EXCEPT (other)",
        "least(part, other) AS asking",
        "greatest(part, other) AS searched",
    )
    return map_groups(
        tiles,
        ["cluster", "asking", "searched"],
        n_shards,
        search_tile,
        _SEARCH_RESULT_SCHEMA,
    )


def _links_in_tile(
    tile: pa.Table, min_cosine: float, beam_width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of verified links between the query rows and the indexed shard, whose rows must come first."""
    indexed_rows, query_rows = (
        np.flatnonzero(pc.equal(tile["part"], tile[side]))
        for side in ("searched", "asking")
    )
    if not len(indexed_rows):
        return
    vectors = to_matrix(tile["vector"])
    clusters = to_matrix(tile["clusters"])
    unit_vectors = l2_normalize(vectors).astype(np.float32)
    index = RangeSearch(
        unit_vectors[indexed_rows], _build_shard_graph(tile[: len(indexed_rows)])
    )
    medoid_idx = medoid(unit_vectors[indexed_rows])
    for queries in np.split(
        query_rows, range(_QUERY_BATCH_SIZE, len(query_rows), _QUERY_BATCH_SIZE)
    ):
        entry_points = np.column_stack(
            [
                np.full(len(queries), medoid_idx),
                np.where(queries < len(indexed_rows), queries, -1),
            ]
        )
        query_idx, match_idx = np.nonzero(
            index.within(
                unit_vectors[queries],
                entry_points,
                min_cosine - _SEARCH_SLACK,
                beam_width,
            )
        )
        query_idx, match_idx = _deduplicate_pairs(
            queries[query_idx], match_idx, clusters, tile["cluster"][0].as_py()
        )
        is_link = cosine_similarities(vectors, query_idx, match_idx) >= min_cosine
        yield query_idx[is_link], match_idx[is_link]


def _build_shard_graph(shard: pa.Table) -> np.ndarray:
    """Build a shard's graph from the merged adjacency lists, dropping edges to nodes outside the shard."""
    adjacency = shard["neighbours"].combine_chunks()
    targets = (
        pc.index_in(adjacency.flatten(), shard["node"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    local_edges = np.argsort(targets, kind="stable")[np.count_nonzero(targets < 0) :]
    return edges_to_graph(
        pc.list_parent_indices(adjacency).to_numpy()[local_edges],
        targets[local_edges],
        len(shard),
    )


def _deduplicate_pairs(
    left: np.ndarray, right: np.ndarray, clusters: np.ndarray, current_cluster: int
) -> tuple:
    """Keep only the pairs with ``left > right`` whose nodes share no earlier cluster."""
    left, right = left[left > right], right[left > right]
    for earlier_clusters in np.where(clusters < current_cluster, clusters, -1).T:
        is_new = ~(clusters[right] == earlier_clusters[left, None]).any(axis=1)
        left, right = left[is_new], right[is_new]
    return left, right


def _build_audit_sample(
    assignments: DataFrame, min_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Return the sampled nodes that have links for the search to find, with ``in_core`` and a ``true_links`` count."""
    nodes = assignments.selectExpr(
        "node", "lot", "copies", "vector", "core", f"core != {_NO_CORE} AS in_core"
    )
    n_core, n_non_core = nodes.selectExpr(
        "count_if(in_core)", "count_if(NOT in_core)"
    ).first()
    sample_key_expr = f"pmod(lot, greatest(IF(in_core, {n_core}, {n_non_core}), 1))"
    linked_rows, end = [], max(settings.audit_rows, 1)
    sample = nodes.filter(f"{sample_key_expr} < {end}")
    while True:
        linked_rows += _true_link_counts(
            nodes, sample.select("node", "core", "vector").toArrow(), min_cosine
        )
        if (
            end >= n_non_core
            or sum(not row.in_core for row in linked_rows) >= settings.audit_linked_rows
        ):
            return create_local_df(
                nodes.sparkSession,
                linked_rows,
                "node long, in_core boolean, true_links long",
            )
        # Cap each round at the size of the training sample to bound memory use.
        start = end
        end = end + max(min(3 * end, settings.training_rows), 1)
        sample = nodes.filter(
            f"NOT in_core AND {sample_key_expr} >= {start} AND {sample_key_expr} < {end}"
        )


def _true_link_counts(
    nodes: DataFrame, audit_sample: pa.Table, min_cosine: float
) -> list[Row]:
    """Count the audited nodes' links by brute-force comparison with all nodes, excluding links within a core."""
    sample_broadcast = nodes.sparkSession.sparkContext.broadcast(audit_sample)

    def count_links(batches: BatchIterator) -> BatchIterator:
        node_ids = sample_broadcast.value["node"].to_numpy()
        core_ids = sample_broadcast.value["core"].to_numpy()
        queries = group_by_length(sample_broadcast.value["vector"].combine_chunks())
        queries = {
            dim: (query_rows, l2_normalize(query_vectors))
            for dim, (query_rows, query_vectors) in queries.items()
        }
        counts = np.zeros(len(node_ids), np.int64)
        in_core = core_ids != _NO_CORE
        for batch in _split_batches(batches):
            candidates = group_by_length(batch["vector"])
            for dim in queries.keys() & candidates.keys():
                (query_rows, query_vectors), (candidate_rows, vectors) = (
                    queries[dim],
                    candidates[dim],
                )
                unit_vectors = l2_normalize(vectors).T
                for offset in range(0, len(query_rows), _MAX_BATCH_ROWS):
                    query_idx, match_idx = np.nonzero(
                        query_vectors[offset : offset + _MAX_BATCH_ROWS] @ unit_vectors
                        >= min_cosine
                    )
                    query_idx = query_rows[offset + query_idx]
                    match_idx = candidate_rows[match_idx]
                    is_other_node = (
                        batch["node"].to_numpy()[match_idx] != node_ids[query_idx]
                    )
                    shares_core = in_core[query_idx] & (
                        batch["core"].to_numpy()[match_idx] == core_ids[query_idx]
                    )
                    np.add.at(
                        counts,
                        query_idx,
                        batch["copies"].to_numpy()[match_idx]
                        * (is_other_node & ~shares_core),
                    )
        yield pa.record_batch(
            {"node": node_ids, "in_core": in_core, "n_links": counts}
        ).filter(counts > 0)

    candidate_nodes = nodes.select("node", "core", "copies", "vector")
    partial_counts = map_batches(
        candidate_nodes, count_links, "node long, in_core boolean, n_links long"
    )
    linked_rows = (
        partial_counts.groupBy("node", "in_core")
        .agg(F.sum("n_links").alias("true_links"))
        .collect()
    )
    sample_broadcast.unpersist()
    return linked_rows


def _compute_recall(links: DataFrame, true_links: DataFrame) -> float | None:
    """Return the lower of overall recall and mean per-node recall, or None if the audit has no links.

    Core and non-core nodes are scored separately and the lower score is used, so a large core cannot mask other misses.
    """
    found_counts = (
        links.join(broadcast(true_links), "node", "left_semi")
        .groupBy("node")
        .agg(F.sum("n_links").alias("n"))
    )
    joined = true_links.join(found_counts, "node", "left").withColumn(
        "n", expr("least(coalesce(n, 0), true_links)")
    )
    recalls = joined.groupBy("in_core").agg(
        expr("least(sum(n) / sum(true_links), avg(n / true_links)) AS recall")
    )
    return recalls.agg(F.min("recall")).first()[0]


def _build_dedup_results(
    rows: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    roots = connected_components(links.select("node", "root"))
    nodes = nodes.join(
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    nodes = nodes.join(roots, "node", "left").selectExpr(
        "digest",
        "first_id",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "coalesce(root, node) AS root",
    )
    linked_nodes = materialize(nodes.filter("n_links > 0"), "linked")
    component_ids = materialize(
        linked_nodes.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "names",
    )
    valid_rows = rows.filter("digest IS NOT NULL").join(
        linked_nodes.join(component_ids, "root"), "digest", "left"
    )
    return (
        valid_rows.unionByName(rows.filter("digest IS NULL"), allowMissingColumns=True)
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array, dropping negative entries."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets((matrix >= 0).sum(axis=1)).astype(np.int32),
        matrix[matrix >= 0],
    )


def _split_batches(batches: BatchIterator) -> BatchIterator:
    return (
        batch[offset : offset + _MAX_BATCH_ROWS]
        for batch in batches
        for offset in range(0, len(batch), _MAX_BATCH_ROWS)
    )
