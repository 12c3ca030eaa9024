"""Near-duplicate detection by exact Jaccard join on word shingles, using a grouped prefix join (Bouros et al., 2012).

1. Sort shingles by ascending document frequency. Two sets can meet the threshold only if their prefixes in that order
   share a shingle, so documents whose prefix contains only unique shingles are pruned immediately.
2. Group documents by prefix and set size, then generate candidate group pairs using prefix, size and positional
   filters. Within a group, identical sets are deduplicated to one representative member.
3. Expand group pairs into member pairs and verify them against the full shingle sets.

A large cluster of near-duplicates would still produce quadratically many pairs. To avoid this, each group is first
compared with one pivot per prefix shingle, which connects the cluster in linear time. The remaining candidates are then
verified unless already connected. The components match those of the full join, whose pairs ``similarity_join`` returns.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, shiftright
from xxhash import xxh3_128_digest

from railtally.llm.blocks import BLOCK_BYTES, POSITION_BITS, Block, TextBlocks
from railtally.llm.components import connected_components
from railtally.llm.exchange import (
    KEYS_PER_BUCKET,
    DistinctKeys,
    Exchange,
    decode_replies,
)
from railtally.llm.frames import (
    BatchIterator,
    filter_kept_documents,
    map_groups,
    materialize,
)
from railtally.llm.words import (
    LOWER_CASE,
    TokenizedTexts,
    pack_binary_array,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    hash_ngrams,
)
from railtally.runtime import temporary_folder

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_PROFILE_SCHEMA = "address long, doc_id long, text_key long, size long, set_digest binary, prefix array<long>"


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    keys_per_bucket: int = KEYS_PER_BUCKET,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``component_size``, ``kept`` and ``text_key`` per input row.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. Two documents
    match if the Jaccard similarity of their shingle sets is greater than or equal to ``threshold``. Each component is
    identified by its smallest document id, and that row is kept.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null or blank texts have no shingles and
    never match. Long texts are not truncated. Null ids sort last. Duplicate rows match like any other copies, and one
    of them is kept. Other columns are ignored, and empty input returns no rows.
    """
    measure = _JaccardThreshold.of(shingle_words, threshold)
    with temporary_folder(docs.sparkSession, "blocks") as temp_dir:
        blocks = TextBlocks(docs, id_col, text_col, temp_dir, block_bytes)
        profiles = _build_profiles(blocks, measure, keys_per_bucket)
        sets, members, postings = _group_shingle_sets(profiles, measure)
        roots = connected_components(
            _verified(_pivot_candidates(postings, members, measure), blocks, measure)
        )
        remaining = _remaining_candidates(
            postings, materialize(_with_root(members, roots), "members"), measure
        )
        roots = connected_components(roots.union(_verified(remaining, blocks, measure)))

    sets = materialize(
        _with_root(sets.select("member", "set_digest", "first", "copies"), roots),
        "sets",
    )
    components = materialize(
        sets.groupBy("root").agg(
            F.min("first").alias("first"), F.sum("copies").alias("copies")
        ),
        "named",
    )
    sets = materialize(
        sets.select("set_digest", "root").join(components, "root"), "sets"
    )
    return _join_document_sets(profiles, sets).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(copies, 1) AS component_size",
        "coalesce(first.address = address, true) AS kept",
        "text_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per ``near_duplicates`` component, preserving all input columns."""
    return filter_kept_documents(
        docs,
        near_duplicates(docs, shingle_words, threshold, id_col, text_col),
        id_col,
        text_col,
    )


def similarity_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
    keys_per_bucket: int = KEYS_PER_BUCKET,
) -> tuple[DataFrame, DataFrame]:
    """Return all matches as ``(pairs, membership)``. Matching rules and edge cases follow ``near_duplicates``.

    Documents with identical shingle sets form an equivalence class, identified by its smallest id. ``pairs`` has one
    row of ``class_id`` and ``other_class_id`` per matching pair of classes. ``membership`` has each input row's
    ``doc_id``, ``class_id`` and ``n_links``, the number of other rows it matches. A cluster of distinct texts that all
    match each other produces quadratically many pairs.
    """
    measure = _JaccardThreshold.of(shingle_words, threshold)
    with temporary_folder(docs.sparkSession, "blocks") as temp_dir:
        blocks = TextBlocks(docs, id_col, text_col, temp_dir, block_bytes)
        profiles = _build_profiles(blocks, measure, keys_per_bucket)
        sets, members, postings = _group_shingle_sets(profiles, measure)
        singletons = members.withColumn("root", col("member"))
        edges = _verified(
            _remaining_candidates(postings, singletons, measure), blocks, measure
        )

    other_sets = sets.selectExpr(
        "member AS other", "first AS other_first", "copies AS other_copies"
    )
    edges = edges.selectExpr(
        "stack(2, sender, member, member, sender) AS (member, other)"
    ).join(other_sets, "other")
    pairs = edges.join(sets, "member").filter("first < other_first")
    classes = sets.join(
        edges.groupBy("member").agg(F.sum("other_copies").alias("linked")),
        "member",
        "left",
    )
    classes = classes.selectExpr(
        "set_digest", "first", "copies - 1 + coalesce(linked, 0) AS n_links"
    )
    membership = _join_document_sets(profiles, materialize(classes, "classes"))
    return (
        pairs.selectExpr(
            "first.doc_id AS class_id", "other_first.doc_id AS other_class_id"
        ),
        membership.selectExpr(
            "doc_id",
            "coalesce(first.doc_id, doc_id) AS class_id",
            "coalesce(n_links, 0) AS n_links",
        ),
    )


@dataclass(frozen=True)
class _JaccardThreshold:
    """Minimum Jaccard similarity, stored as the integer ratio ``numerator / denominator`` so that ties are exact."""

    shingle_words: int
    numerator: int
    denominator: int

    @classmethod
    def of(cls, shingle_words: int, threshold: float) -> _JaccardThreshold:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle has at least one word, and the threshold lies above 0 and at most at 1."
            )
        return cls(
            shingle_words,
            *Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio(),
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's sorted, distinct shingle hashes, and the per-text offsets into it."""
        words = TokenizedTexts.of(texts, LOWER_CASE)
        hashes = words.hashes()
        is_shingle_start = words.window_fits(self.shingle_words)
        shingles = hash_ngrams(hashes, self.shingle_words)
        for count in range(1, self.shingle_words):
            starts = words.bounds[:-1][words.counts == count]
            shingles[starts] = hash_ngrams(
                hashes[concat_ranges(starts, np.full(len(starts), count))], count, count
            )[::count]
            is_shingle_start[starts] = True
        shingles = shingles[is_shingle_start]
        offsets = lengths_to_offsets(is_shingle_start)[words.bounds]
        for doc_shingles in np.split(shingles, offsets[1:-1]):
            doc_shingles.sort()
        is_run_start = mark_run_starts(shingles, words.owners()[is_shingle_start])
        return shingles[is_run_start], lengths_to_offsets(is_run_start)[offsets]

    def prefix_length(self, size: int | np.ndarray) -> int | np.ndarray:
        return size * (self.denominator - self.numerator) // self.denominator + 1

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return overlap * self.denominator >= self.numerator * (
            len(left) + len(right) - overlap
        )

    def enough(self, overlap: str, size: str, other_size: str) -> str:
        """Build a SQL predicate for whether ``overlap`` meets the threshold for sets of the given sizes."""
        return f"{overlap} * {self.numerator + self.denominator} >= {self.numerator} * ({size} + {other_size})"

    def may_link(self, other: str) -> str:
        """Build the SQL positional filter for a posting and the struct ``other``, assuming no earlier shared shingle."""
        return self.enough(f"least(rest, {other}.rest)", "size", f"{other}.size")


def _build_profiles(
    blocks: TextBlocks, measure: _JaccardThreshold, keys_per_bucket: int
) -> DataFrame:
    """Compute each document's shingle set size, set digest and the prefix shingles it shares with other documents.

    The digest and prefix are null if no prefix shingle occurs in another document.
    """
    exchange = Exchange.sized(
        blocks.estimated_words, keys_per_bucket, further=np.uint32
    )

    def emit_shingle_counts(block: Block, _: BatchIterator) -> BatchIterator:
        keys = DistinctKeys(measure.shingle_sets(block.docs["text"])[0])
        yield exchange.packets(block.number, keys, further=keys.counts() - 1)

    def compute_log_frequencies(
        keys: np.ndarray, extra_counts: np.ndarray
    ) -> np.ndarray:
        _, key_indices = np.unique(keys, return_inverse=True)
        # The log-scaled frequency fits in a byte and is 0 only for shingles that occur in a single document.
        return np.rint(4 * np.log2(np.bincount(key_indices, extra_counts + 1.0)))[
            key_indices
        ]

    def build_block_profiles(block: Block, replies: BatchIterator) -> BatchIterator:
        shingles, offsets = measure.shingle_sets(block.docs["text"])
        log_freqs = DistinctKeys(shingles).per_occurrence(
            decode_replies(pa.Table.from_batches(replies))
        )
        sizes = np.diff(offsets)
        n_unshared = np.diff(lengths_to_offsets(log_freqs == 0)[offsets])
        digests = [None] * len(sizes)
        prefixes = [None] * len(sizes)
        for i in np.flatnonzero(
            (sizes > 0) & (n_unshared < measure.prefix_length(sizes))
        ):
            doc_slice = slice(offsets[i], offsets[i + 1])
            prefix_indices = np.argsort(log_freqs[doc_slice], kind="stable")[
                n_unshared[i] : measure.prefix_length(sizes[i])
            ]
            digests[i], prefixes[i] = xxh3_128_digest(shingles[doc_slice]), shingles[
                doc_slice
            ][prefix_indices].view(np.int64)
        yield pa.record_batch(
            {
                "address": block.addresses,
                "doc_id": block.docs["doc_id"],
                "text_key": block.docs["text_key"],
                "size": sizes,
                "set_digest": pa.array(digests, pa.binary()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )

    frequencies = exchange.replies(
        blocks.map(emit_shingle_counts, exchange.packet_schema), compute_log_frequencies
    )
    return materialize(
        blocks.map(build_block_profiles, _PROFILE_SCHEMA, frequencies.drop("n_marked")),
        "profiles",
    )


def _group_shingle_sets(
    profiles: DataFrame, measure: _JaccardThreshold
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the distinct candidate shingle sets, their ``group`` assignments and the groups' postings.

    Each set has a representative ``member``, its ``first`` document by id, and a document count in ``copies``. Sets
    with the same size and prefix form a group, identified by its smallest member.
    """
    grouped_by_set = profiles.filter("set_digest IS NOT NULL").groupBy(
        "set_digest", "size", "prefix"
    )
    sets = grouped_by_set.agg(
        expr("min(address) AS member"),
        expr(
            "min(struct(doc_id IS NULL AS lacks_id, doc_id, text_key, address)) AS first"
        ),
        expr("count(*) AS copies"),
    )
    sets = materialize(
        sets.selectExpr("*", "unhex(md5(concat(size, string(prefix)))) AS group_key"),
        "sets",
    )
    groups = materialize(
        sets.groupBy("group_key", "size", "prefix").agg(F.min("member").alias("group")),
        "groups",
    )
    members = materialize(
        sets.select("member", "group_key")
        .join(groups, "group_key")
        .select("member", "group"),
        "members",
    )
    return sets, members, _build_postings(groups, measure)


def _build_postings(groups: DataFrame, measure: _JaccardThreshold) -> DataFrame:
    """Return one row per group and shared prefix shingle; ``rest`` counts the shingles from that position onward."""
    prefix_length = f"(size * {measure.denominator - measure.numerator} DIV {measure.denominator} + 1)"
    prefixes = groups.selectExpr(
        "group", "size", f"size - {prefix_length} + size(prefix) AS shared", "prefix"
    )
    prefixes = prefixes.selectExpr(
        "* EXCEPT (prefix)", "posexplode(prefix) AS (place, shingle)"
    )
    return prefixes.selectExpr("shingle", "group", "size", "shared - place AS rest")


def _pivot_candidates(
    postings: DataFrame, members: DataFrame, measure: _JaccardThreshold
) -> DataFrame:
    """Pair each member with the first member of its own group and of each prefix shingle's pivot group.

    A shingle's pivot is the group in which it appears earliest, relative to set size.
    """
    pivot = expr("min(struct(-rest / size AS lateness, group, size, rest)) AS pivot")
    pivots = (
        postings.groupBy("shingle")
        .agg(pivot, F.count("*").alias("groups"))
        .filter("groups > 1")
    )
    group_pairs = postings.join(materialize(pivots, "pivots"), "shingle").filter(
        measure.may_link("pivot")
    )
    group_pairs = materialize(
        group_pairs.selectExpr("group", "pivot.group AS sender").distinct(),
        "group-pairs",
    )
    cross_group_pairs = members.join(
        group_pairs.filter("sender != group"), "group"
    ).select("sender", "member")
    return cross_group_pairs.union(
        members.filter("member != group").select("group", "member")
    )


def _remaining_candidates(
    postings: DataFrame, members: DataFrame, measure: _JaccardThreshold
) -> DataFrame:
    """Return all member pairs that pass the filters and are not yet in the same component.

    Each posting is first joined to one summary per other component, and is joined to that component's postings only
    if the summary allows a match. The index only needs shingles early enough to match as the smaller set of a pair.
    """
    postings = postings.join(members.select("group", "root").distinct(), "group")
    cross_component_shingles = (
        postings.groupBy("shingle")
        .agg(expr("min(root) < max(root) AS disputed"))
        .filter("disputed")
    )
    postings = materialize(
        postings.join(
            materialize(cross_component_shingles, "disputed"), "shingle", "left_semi"
        ),
        "postings",
    )

    inverted_index = postings.filter(measure.enough("rest", "size", "size"))
    inverted_index = inverted_index.selectExpr(
        "shingle", "root AS other_root", "struct(group, size, rest) AS other"
    )
    best_case = expr("struct(min(other.size) AS size, max(other.rest) AS rest) AS best")
    summaries = materialize(
        inverted_index.groupBy("shingle", "other_root").agg(best_case), "summaries"
    )
    group_pairs = (
        postings.join(summaries, "shingle")
        .filter(
            f"root != other_root AND best.size <= size AND {measure.may_link('best')}"
        )
        .join(inverted_index, ["shingle", "other_root"])
        .filter(
            f"(other.size < size OR other.size = size AND other_root < root) AND {measure.may_link('other')}"
        )
        .selectExpr("group", "root", "other.group AS other_group", "other_root")
    )
    senders = members.selectExpr(
        "member AS sender", "group AS other_group", "root AS other_root"
    )
    expanded_pairs = materialize(group_pairs.distinct(), "group-pairs").join(
        members, ["group", "root"]
    )
    return expanded_pairs.join(senders, ["other_group", "other_root"]).select(
        "sender", "member"
    )


def _verified(
    candidates: DataFrame, blocks: TextBlocks, measure: _JaccardThreshold
) -> DataFrame:
    """Return the candidate pairs that meet the Jaccard threshold.

    Each ``sender``'s shingle set is shuffled once to each block that contains members to compare it with.
    """

    def fetch_shingle_sets(block: Block, batches: BatchIterator) -> BatchIterator:
        for senders in (batch["sender"] for batch in batches):
            sets = measure.shingle_sets(
                block.docs["text"].take(block.places(senders.to_numpy()))
            )
            yield pa.record_batch(
                {"sender": senders, "shingles": pack_binary_array(*sets)}
            )

    def verify_pairs(block: Block, batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            addresses = np.unique(batch["members"].flatten().to_numpy())
            shingles, offsets = measure.shingle_sets(
                block.docs["text"].take(block.places(addresses))
            )
            sets, edges = (
                dict(zip(addresses.tolist(), np.split(shingles, offsets[1:-1]))),
                [],
            )
            for sender, packed_set, members in zip(
                batch["sender"].to_pylist(), batch["shingles"], batch["members"]
            ):
                sender_set = np.frombuffer(packed_set.as_py(), np.uint64)
                edges += [
                    (sender, member)
                    for member in members.as_py()
                    if measure.links(sender_set, sets[member])
                ]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T),
                names=["sender", "member"],
            )

    requests = candidates.groupBy(
        "sender", shiftright("member", POSITION_BITS).alias("block")
    )
    requests = materialize(
        requests.agg(collect_list("member").alias("members")), "requests"
    )
    senders = requests.select(
        "sender", shiftright("sender", POSITION_BITS).alias("block")
    ).distinct()
    requests_with_sets = requests.join(
        blocks.map(fetch_shingle_sets, "sender long, shingles binary", senders).hint(
            "merge"
        ),
        "sender",
    )
    return materialize(
        blocks.map(verify_pairs, "sender long, member long", requests_with_sets),
        "links",
    )


def _join_document_sets(profiles: DataFrame, sets: DataFrame) -> DataFrame:
    """Join each document to its shingle set. The set columns are null for documents that cannot match."""
    candidate_docs = profiles.filter("set_digest IS NOT NULL").join(sets, "set_digest")
    return candidate_docs.unionByName(
        profiles.filter("set_digest IS NULL"), allowMissingColumns=True
    )


def _with_root(members: DataFrame, roots: DataFrame) -> DataFrame:
    joined = members.join(roots.withColumnRenamed("node", "member"), "member", "left")
    return joined.withColumn("root", coalesce("root", "member"))
