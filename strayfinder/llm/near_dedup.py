"""Cluster near-duplicate documents by Order MinHash, verified by banded alignment.

Texts with a matching sketch share a bucket. Each is first aligned with the bucket's pivot, which
resolves a group of near duplicates of any size with one alignment per member. Only texts still in
different clusters are then compared pairwise, so the choice of pivot causes no missed links.

A sketch can fall entirely inside a passage that many unrelated texts quote. In such large groups,
texts are paired only if they share some of their rarest words, as all similar texts do (prefix
filtering, Chaudhuri et al., 2006). Texts with too few rare words, and those in small groups, are
compared in blocks of bounded size, aligning only pairs that pass length and word-overlap filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from strayfinder.llm.alignment import is_within_edit_distance
from strayfinder.llm.batches import (
    CHUNK_BYTES,
    sizes_to_offsets,
    flatten_bytes,
    flatten_lists,
    group_batches,
    segment_ids,
    rechunk,
    to_binary,
    to_lists,
)
from strayfinder.llm.components import contract_to_stars, connected_components
from strayfinder.llm.corpus import (
    attach,
    apply_preserving_columns,
    map_batches,
    rank,
    text_digest,
)
from strayfinder.llm.order_minhash import (
    label_occurrences,
    min_hash_positions,
    sketch_hashes,
)
from strayfinder.llm.prefixes import find_prefix_filter_pairs
from strayfinder.llm.staging import join_summary, stage, stage_summary
from strayfinder.llm.words import hash_shingles, split_words

BLOCK_TEXTS = 64
# A group is large if the texts outside its main cluster fill more blocks than this.
_LARGE_GROUP_BLOCKS = 4
_ROUNDING_TOLERANCE = 1e-9
_WORD_BINS = 1 << 15


@dataclass(frozen=True)
class MatchConfig:
    """Similarity threshold and candidate generation settings.

    Two texts with shingle Jaccard similarity ``J``, shared in the same order, match on a sketch of
    ``n`` samples with probability about ``J ** n``. With the defaults, a pair at 0.5 is missed once
    in 1e8, regardless of how many other texts share its buckets.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    sketches: int = 64
    samples: int = 2

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.sketches, self.samples
        if not 0 < self.similarity <= 1 or min(sizes) < 1:
            raise ValueError("the similarity lies in (0, 1], and sizes are positive")


def cluster_near_duplicates(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``class_id``, the cluster's minimum id, and ``is_first``, which flags that document.

    Two texts are linked if ``1 - word edit distance / longer length`` is at least the similarity
    threshold. ASCII case, punctuation and whitespace are ignored. Clusters are the connected
    components of these links. Texts without words are linked only if equal, with null treated as
    empty. A cluster of null ids has a null ``class_id``. Ties on id are broken by a hash of the
    text; rows equal in both get the same result.

    Empty input returns no rows. Existing columns with the output names are overwritten.
    """
    clusters = _cluster_texts(docs, config).select(
        "digest", col("first").alias("class_id")
    )
    first_doc = col("class_id")
    is_first = (first_doc["rank"] == rank()) & first_doc["is_own"]
    clustered = attach(docs, clusters, {"digest": text_digest()})
    return clustered.withColumns(
        {"class_id": first_doc["doc_id"], "is_first": is_first}
    )


def drop_near_duplicates(
    docs: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the first document of each cluster unchanged, deduplicated by id and text."""

    def deduplicate(df: DataFrame) -> DataFrame:
        first_keys = (
            _cluster_texts(df, config)
            .filter("first.is_own")
            .select("first.rank", "digest")
        )
        keyed = df.withColumns({"rank": rank(), "digest": text_digest()})
        tiebreaker = to_json(struct(*df.drop("text").columns))
        row_number = F.row_number().over(
            Window.partitionBy("rank", "digest").orderBy(tiebreaker)
        )
        first_docs = keyed.join(
            first_keys.hint("merge"), ["rank", "digest"], "left_semi"
        )
        return first_docs.withColumn("copy", row_number).filter("copy = 1")

    return apply_preserving_columns(docs, deduplicate)


def _cluster_texts(docs: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each distinct text's ``digest`` and the ``first`` document of its cluster."""
    texts = stage(_sketch_texts(docs, config))
    members = stage(_bucket_members(texts))
    candidate_nodes = members.select("node").distinct().hint("merge")
    words = stage(
        texts.select("node", "words").join(candidate_nodes, "node", "left_semi")
    )

    roots = connected_components(stage(_link_to_pivots(members, words, config)))
    cluster_links = _link_clusters(
        _find_unresolved_texts(members, roots), words, config
    )
    if not cluster_links.isEmpty():
        roots = connected_components(roots.union(cluster_links))

    clustered = _with_roots(texts.select("node", "digest", "rank", "doc_id"), roots)
    first_docs = clustered.groupBy("root").agg(
        F.min(struct("rank", "digest", "doc_id")).alias("least")
    )
    is_first_text = (col("least.digest") == col("digest")).alias("is_own")
    first_doc = struct("least.rank", "least.doc_id", is_first_text).alias("first")
    return join_summary(clustered, first_docs, "root").select("digest", first_doc)


def _sketch_texts(docs: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one ``node`` per distinct text, with its first document, word hashes and sketches."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rechunk(batches, CHUNK_BYTES):
            words = split_words(batch["text"])
            hashes = words.hashes()
            n_words = np.diff(words.bounds)
            kmers, offsets = hash_shingles(hashes, words.bounds, config.shingle_words)
            labelled = label_occurrences(kmers, offsets)
            positions = min_hash_positions(
                labelled, offsets, config.sketches, config.samples
            )
            buckets = sketch_hashes(labelled, positions).view(np.int64)
            bucket_offsets = sizes_to_offsets((n_words > 0) * config.sketches)
            yield (
                *batch.select(["node", "digest", "rank", "doc_id"]).columns,
                n_words,
                to_binary(hashes.astype(np.uint32), words.bounds),
                to_lists(buckets.ravel(), bucket_offsets),
            )

    distinct_texts = (
        docs.select(
            text_digest().alias("digest"), rank().alias("rank"), "doc_id", "text"
        )
        .groupBy("digest")
        .agg(
            F.min("rank").alias("rank"),
            F.min("doc_id").alias("doc_id"),
            first("text").alias("text"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    schema = (
        "node long, digest binary, rank long, doc_id long, n_words int, words binary, "
        "bucket array<long>"
    )
    return map_batches(distinct_texts, schema, compute_sketches)


def _bucket_members(texts: DataFrame) -> DataFrame:
    """Return the members of each bucket with multiple texts, plus its ``size`` and ``pivot``."""
    sketches = explode("bucket").alias("bucket")
    entries = texts.select(
        "node", "n_words", xxhash64("digest").alias("draw"), sketches
    )
    # All buckets pick pivots by the same hash, so a group's buckets yield the same pairs to align.
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"),
        min_by("node", "draw").alias("pivot"),
        min_by("n_words", "draw").alias("pivot_words"),
    )
    return join_summary(entries.drop("draw"), buckets.filter("size > 1"), "bucket")


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.hint("merge"), "node", "left")
    return joined.withColumn("root", coalesce("root", "node"))


def _are_similar(left: pa.Scalar, right: pa.Scalar, similarity: float) -> bool:
    """Return whether two texts, given as packed word hashes, meet the similarity threshold."""
    left_words, right_words = (
        np.frombuffer(words.as_buffer(), np.uint32) for words in (left, right)
    )
    return is_within_edit_distance(
        left_words,
        right_words,
        int(_max_edit_distance(max(len(left_words), len(right_words)), similarity)),
    )


def _max_edit_distance(
    max_length: np.ndarray | int, similarity: float
) -> np.ndarray | float:
    return (1 - similarity + _ROUNDING_TOLERANCE) * max_length


def _link_pairs(pairs: DataFrame, config: MatchConfig) -> DataFrame:
    """Link similar pairs, given rows of two nodes followed by their two packed texts."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        yield contract_to_stars(
            (node.as_py(), other.as_py())
            for batch in batches
            for node, other, *texts in zip(*batch.columns)
            if _are_similar(*texts, config.similarity)
        )

    return map_batches(pairs, "node long, other long", verify_pairs)


def _link_to_pivots(
    members: DataFrame, words: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the links between texts and the pivots of their buckets."""
    length_cols = "n_words", "pivot_words"
    may_match = least(*length_cols) >= greatest(*length_cols) * (
        config.similarity - _ROUNDING_TOLERANCE
    )
    candidates = (
        members.filter(may_match & (col("node") != col("pivot")))
        .select("node", "pivot")
        .distinct()
        .join(words.toDF("pivot", "of_pivot").hint("merge"), "pivot")
        .join(words.hint("merge"), "node")
        .select("node", "pivot", "words", "of_pivot")
    )
    return _link_pairs(candidates, config)


def _find_unresolved_texts(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return texts in ``buckets`` that span multiple clusters, keyed by the ``main`` cluster.

    The main cluster is the largest in a bucket. Pivots are excluded because they have already been
    compared with every member.
    """
    non_pivots = members.filter("node <> pivot AND size > 2")
    clustered = _with_roots(non_pivots.select("bucket", "node"), roots)
    main_root = F.max(struct("count", "root"))["root"].alias("main")
    buckets = clustered.groupBy("bucket", "root").count().groupBy("bucket")
    mixed_buckets = buckets.agg(count("*").alias("n_classes"), main_root).filter(
        "n_classes > 1"
    )
    return (
        join_summary(clustered, mixed_buckets, "bucket")
        .groupBy("main", "node", "root")
        .agg(collect_list("bucket").alias("buckets"))
    )


def _link_clusters(
    unresolved: DataFrame, words: DataFrame, config: MatchConfig
) -> DataFrame:
    """Link clusters that have similar texts in a shared bucket.

    The rarest few words that two similar texts share are in the prefixes of both. If all of those
    are rare, prefix filtering finds the pair. Otherwise both prefixes contain a frequent word, and
    the texts fall back to blockwise comparison.
    """
    texts = stage(unresolved.join(words.hint("merge"), "node"))
    non_main_counts = texts.filter("root <> main").groupBy("main").count()
    large_groups = stage_summary(
        non_main_counts.filter(col("count") > _LARGE_GROUP_BLOCKS * BLOCK_TEXTS)
    )
    if large_groups.isEmpty():
        return stage(_link_in_blocks(texts, config))

    def min_overlap(max_length: np.ndarray) -> np.ndarray:
        return max_length - _max_edit_distance(max_length, config.similarity).astype(
            np.int64
        )

    large_group_texts = texts.join(large_groups, "main", "left_semi")
    pairs = stage(find_prefix_filter_pairs(large_group_texts, min_overlap, BLOCK_TEXTS))
    prefix_links = stage(
        _link_candidate_pairs(
            pairs.filter("node <> partner"), large_group_texts, config
        )
    )
    fallback_nodes = pairs.filter("node = partner").hint("merge")
    remaining = texts.join(large_groups, "main", "left_anti").unionByName(
        large_group_texts.join(fallback_nodes, ["main", "node"], "left_semi")
    )
    return prefix_links.union(stage(_link_in_blocks(stage(remaining), config)))


def _link_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, config: MatchConfig
) -> DataFrame:
    """Link the clusters of candidate pairs that share a bucket and are similar."""
    nodes = texts.select("main", "node", "root", "buckets", "words")
    partners = nodes.toDF(
        "main", "partner", "partner_root", "partner_buckets", "partner_words"
    )
    candidates = (
        pairs.join(nodes.hint("merge"), ["main", "node"])
        .join(partners.hint("merge"), ["main", "partner"])
        .filter(arrays_overlap("buckets", "partner_buckets"))
        .select("root", "partner_root", "words", "partner_words")
    )
    return _link_pairs(candidates, config)


def _link_in_blocks(texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Link clusters by a blockwise self-join of texts that share a bucket.

    Each block of texts outside a main cluster (the left side, ``guest_block``) is compared with
    itself, later such blocks and the main cluster's blocks (the right side, ``host_block``).
    Members of the main cluster are therefore never compared with each other, whatever its size.
    """

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        yield contract_to_stars(
            link
            for block_pair in group_batches(batches, "meeting")
            for link in _link_block_pair(
                pa.concat_batches(list(block_pair)), config.similarity
            )
        )

    block_counts = texts.groupBy("main").agg(
        ceil(count_if(col("root") != col("main")) / BLOCK_TEXTS).alias("guest_blocks"),
        ceil(count_if(col("root") == col("main")) / BLOCK_TEXTS).alias("main_blocks"),
    )
    block_id = expr(
        "if(root = main, guest_blocks + pmod(xxhash64(node), main_blocks), "
        "pmod(xxhash64(node), guest_blocks))"
    )
    blocked = join_summary(texts, block_counts, "main").withColumn("block", block_id)
    left = blocked.filter("root <> main").selectExpr(
        "*",
        "true AS is_guest",
        "block AS guest_block",
        "explode(sequence(block, guest_blocks + main_blocks - 1)) AS host_block",
    )
    right = blocked.selectExpr(
        "*",
        "false AS is_guest",
        "explode(sequence(0, least(block, guest_blocks - 1))) AS guest_block",
        "block AS host_block",
    ).filter("guest_block <> host_block")
    block_pair_key = xxhash64("main", "guest_block", "host_block").alias("meeting")
    block_pairs = left.union(right).select(
        block_pair_key,
        "is_guest",
        expr("NOT is_guest OR guest_block = host_block AS is_host"),
        "root",
        "buckets",
        "words",
    )
    partitioned = block_pairs.repartition("meeting").sortWithinPartitions("meeting")
    return map_batches(partitioned, "node long, other long", compare_blocks)


def _link_block_pair(texts: pa.RecordBatch, similarity: float) -> set[tuple[int, int]]:
    """Return the root pairs linked across two blocks. A self-paired block is on both sides."""
    left = texts.filter(texts["is_guest"])
    right = texts.filter(texts["is_host"])
    left_roots = left["root"].to_numpy()
    right_roots = right["root"].to_numpy()
    compare_roots = np.greater if len(left) + len(right) > len(texts) else np.not_equal
    is_candidate = compare_roots.outer(left_roots, right_roots) & _shared_bucket_mask(
        left["buckets"], right["buckets"]
    )
    left_words = left["words"]
    right_words = right["words"]
    links = set()
    for i, j in _filter_candidate_pairs(
        left_words, right_words, is_candidate, similarity
    ):
        link = int(left_roots[i]), int(right_roots[j])
        if link not in links and _are_similar(
            left_words[i], right_words[j], similarity
        ):
            links.add(link)
    return links


def _shared_bucket_mask(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return a boolean matrix marking which left and right bucket lists overlap."""
    buckets, offsets = flatten_lists(pa.concat_arrays([left, right]))
    unique_buckets, bucket_indices = np.unique(buckets, return_inverse=True)
    membership = np.zeros((len(offsets) - 1, len(unique_buckets)), np.float32)
    membership[segment_ids(offsets), bucket_indices] = 1
    return membership[: len(left)] @ membership[len(left) :].T > 0


def _filter_candidate_pairs(
    left: pa.Array, right: pa.Array, is_candidate: np.ndarray, similarity: float
) -> Iterator[tuple[int, int]]:
    """Yield the indices of candidate pairs that pass the length and word-overlap filters.

    Each word of the longer text that the other lacks costs an edit. Words are counted in hash bins,
    where collisions can only overestimate the overlap, so there are no false negatives.
    """
    (left_bins, left_offsets), (right_bins, right_offsets) = _hash_words_to_bins(
        left
    ), _hash_words_to_bins(right)
    lengths = np.diff(left_offsets), np.diff(right_offsets)
    max_length = np.maximum.outer(*lengths)
    min_overlap = max_length - _max_edit_distance(max_length, similarity).astype(
        np.int64
    )
    is_candidate = is_candidate & (np.minimum.outer(*lengths) >= min_overlap)
    if not is_candidate.any():
        return
    right_counts = np.zeros((_WORD_BINS, len(right)), np.int32)
    np.add.at(
        right_counts.ravel(),
        right_bins * len(right) + segment_ids(right_offsets),
        np.int32(1),
    )
    for i in np.flatnonzero(is_candidate.any(axis=1)).tolist():
        bins, counts = np.unique(
            left_bins[left_offsets[i] : left_offsets[i + 1]], return_counts=True
        )
        overlap = np.minimum(right_counts[bins], counts.astype(np.int32)[:, None]).sum(
            0, np.int32
        )
        for j in np.flatnonzero(is_candidate[i] & (overlap >= min_overlap[i])).tolist():
            yield i, j


def _hash_words_to_bins(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    packed, offsets = flatten_bytes(texts)
    return packed.view(np.uint32) % _WORD_BINS, offsets // 4
