"""Score documents with a Pitman-Yor model that is too large for a single machine.

Tokens are shuffled to the lanes (logical partitions) holding their word's model shard, and each
document's partial sums are then shuffled to a single task. Both shuffles use packed binary payloads
and exclude the raw text. Each lane also receives the totals for any of its tokens' contexts that
are too rare to be broadcast.

Together, the tokens and model are larger than the corpus, so lanes are processed in passes. Each
pass frees its shuffle data before the next begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from strayfinder.llm.batches import (
    sizes_to_offsets,
    find_sorted,
    flatten_bytes,
    flatten_lists,
    coalesce_batches,
    group_batches,
    segment_ids,
    concat_ranges,
    rechunk,
    run_offsets,
    sums,
    to_binary,
)
from strayfinder.llm.bigrams import (
    CELL_SHIFT,
    CHUNK_BYTES,
    TOKENS_PER_LANE,
    find_hashes,
    assign_lanes,
    run_length_encode_words,
    plan_lanes,
    tokenize,
    unpack_column,
)
from strayfinder.llm.corpus import attach, document_key, map_batches, alias_columns
from strayfinder.llm.language_model import MAX_BROADCAST_CONTEXTS, PitmanYorModel
from strayfinder.llm.staging import stage
from strayfinder.llm.words import mix64

# Each pass rereads the texts and shuffles its share of the tokens. This does not affect results.
NUM_PASSES = 2

# Each token packs its context's broadcast row and its document's index in the payload into 32 bits.
# Non-broadcast contexts map to the last row, and their full hashes are sent alongside the tokens.
_DOC_INDEX_BITS = 32 - MAX_BROADCAST_CONTEXTS.bit_length()
_MAX_DOCS_PER_PAYLOAD = 1 << _DOC_INDEX_BITS
_SCORING_BATCH_BYTES = 1 << 18
_MODEL_BATCH_BYTES = 4 << 20

# The sort key ``turn`` orders a lane's model rows (``2 * lane``) just before its tokens.
_WORDS_SCHEMA = "lane long, turn long, words binary, runs binary"
_MODEL_SCHEMA = f"{_WORDS_SCHEMA}, contexts binary, masses binary, counts binary, parent_masses binary"
_TOKENS_SCHEMA = (
    f"{_WORDS_SCHEMA}, tokens binary, rare binary, ranks binary, variants binary"
)
_RARE_CONTEXTS_SCHEMA = (
    "lane long, turn long, rare binary, totals binary, back_off binary"
)
_SUMS_SCHEMA = "rank long, variant long, n_tokens long, n_known long, base_score double, score double"
_SUMS_DTYPE = np.dtype(
    [
        tuple(field.split())
        for field in _SUMS_SCHEMA.replace("long", "int64").split(", ")
    ]
)
_SUMS_BUFFER_BYTES = 16 << 20


def score_documents(
    docs: DataFrame,
    model: PitmanYorModel,
    lane_tokens: int = TOKENS_PER_LANE,
    passes: int = NUM_PASSES,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. A null
    or empty text has only the end token. ``n_known`` counts tokens seen in training. ``score`` sums
    the tokens' log10 predictive probabilities, each averaged over the model's samples.
    ``base_score`` is the same sum for an add-one smoothed unigram baseline.

    Ids may be null or duplicated. Duplicate rows get the same result, empty input returns no rows,
    and existing columns with the output names are overwritten. More ``passes`` use less disk.
    """
    if passes < 1:
        raise ValueError("at least one pass is needed")
    sc = docs.sparkSession.sparkContext
    lane_offsets = sc.broadcast(plan_lanes(docs, model.n_shards, lane_tokens))
    frequent_contexts = sc.broadcast(model.contexts)
    model_stats = sc.broadcast((model.totals, model.back_off, model.unknown_mass))
    base_total = model.n_tokens + model.n_words + 1
    singleton_parent_mass = 1 - model.prior.parent_discount

    def score_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lane_batches in group_batches(batches, "lane"):
            model_batches, shard = [], None
            for turn_batches in group_batches(lane_batches, "turn"):
                for payloads in rechunk(turn_batches, _SCORING_BATCH_BYTES, "tokens"):
                    if payloads["tokens"].null_count:
                        model_batches.append(payloads)
                        continue
                    if shard is None:
                        broadcast_values = frequent_contexts.value, *model_stats.value
                        shard = _ModelShard(
                            model_batches or [payloads[:0]],
                            *broadcast_values,
                            singleton_parent_mass,
                        )
                        model_batches.clear()
                    yield pa.record_batch(
                        list(shard.score(payloads, base_total)), [*_SUMS_DTYPE.names]
                    )

    def emit_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for scores in coalesce_batches(score_lanes(batches), _SUMS_BUFFER_BYTES):
            records = _sum_by_document(np.rec.fromarrays(scores.columns, _SUMS_DTYPE))
            partition_keys = (_hash_document_keys(records) >> 32) * int(
                lane_offsets.value[-1]
            ) >> 32
            payload_offsets = run_offsets(partition_keys)
            packed = to_binary(
                records.view(np.uint8), payload_offsets * _SUMS_DTYPE.itemsize
            )
            yield partition_keys[payload_offsets[:-1]], packed

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for payloads in rechunk(batches, _SUMS_BUFFER_BYTES, "sums"):
            records = _sum_by_document(unpack_column(payloads, "sums", _SUMS_DTYPE))
            yield [records[name] for name in _SUMS_DTYPE.names]

    def run_pass(lane_range: range) -> DataFrame:
        tokens = _send_tokens(keyed_docs, lane_offsets, frequent_contexts, lane_range)
        payloads = _build_model_payloads(model, lane_offsets, lane_range).unionByName(
            tokens, allowMissingColumns=True
        )
        if rare_payloads is None:
            null_binary = lit(None).cast("binary")
            payloads = payloads.withColumns(
                {"totals": null_binary, "back_off": null_binary}
            )
        else:
            pass_rare_payloads = rare_payloads.filter(
                col("lane").between(lane_range[0], lane_range[-1])
            )
            payloads = payloads.unionByName(
                pass_rare_payloads, allowMissingColumns=True
            )
        sorted_payloads = payloads.repartition("lane").sortWithinPartitions("turn")
        lane_sums = map_batches(
            sorted_payloads, "home long, sums binary", emit_partial_sums
        )
        shuffled_sums = lane_sums.repartition("home").sortWithinPartitions("home")
        return stage(map_batches(shuffled_sums, _SUMS_SCHEMA, merge_partial_sums))

    keyed_docs, rare_payloads = (
        docs.select(*alias_columns(document_key()), "text"),
        None,
    )
    if model.rare_contexts is not None:
        rare_payloads = stage(
            _build_rare_context_payloads(
                model, keyed_docs, lane_offsets, frequent_contexts
            )
        )
    pass_offsets = sorted(
        {int(lane_offsets.value[-1]) * i // passes for i in range(passes + 1)}
    )
    partial_sums = reduce(
        DataFrame.union, (run_pass(range(*bounds)) for bounds in pairwise(pass_offsets))
    )
    doc_counts = keyed_docs.select("rank", "variant", lit(1).alias("copies"))
    # Rows with the same id and text contribute to the same sums, so divide by the number of copies.
    totals = (
        partial_sums.unionByName(doc_counts, allowMissingColumns=True)
        .groupBy("rank", "variant")
        .agg(
            *(
                expr(f"sum({name}) div sum(copies) AS {name}")
                for name in ("n_tokens", "n_known")
            ),
            *(
                expr(f"sum({name}) / sum(copies) AS {name}")
                for name in ("base_score", "score")
            ),
        )
        .withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
    )
    return attach(docs, stage(totals), document_key())


def _hash_document_keys(records: np.ndarray) -> np.ndarray:
    """Hash each record's document key."""
    return mix64((records["rank"] + records["variant"]).view(np.uint64))


def _sum_by_document(records: np.ndarray) -> np.ndarray:
    """Sum records by document key and return the totals sorted by key hash."""
    records = np.asarray(records).take(np.argsort(_hash_document_keys(records)))
    doc_offsets = run_offsets(records["rank"], records["variant"])
    totals = records.take(doc_offsets[:-1])
    for name in _SUMS_DTYPE.names[2:]:
        totals[name] = sums(records[name], doc_offsets)
    return totals


def _build_model_payloads(
    model: PitmanYorModel, lane_offsets: Broadcast, lane_range: range
) -> DataFrame:
    """Build payloads that replicate each model shard to all of its lanes in ``lane_range``."""
    singleton_mass = 1 - model.prior.discount
    n_samples = len(model.unknown_mass)

    def emit_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in coalesce_batches(batches, _MODEL_BATCH_BYTES):
            shards = batch["word"].to_numpy() % (len(lane_offsets.value) - 1)
            order = np.argsort(shards)
            lanes = lane_offsets.value[shards[order]]
            ends = lane_offsets.value[shards[order] + 1]
            lanes = lanes.clip(min=lane_range.start)
            ends = ends.clip(max=lane_range.stop)
            while len(order):
                yield pack_rows(batch.take(order), lanes)
                has_more = lanes + 1 < ends
                order = order[has_more]
                lanes = lanes[has_more] + 1
                ends = ends[has_more]

    def pack_rows(rows: pa.RecordBatch, lanes: np.ndarray) -> tuple:
        payload_offsets, (contexts, context_offsets) = run_offsets(
            lanes
        ), flatten_lists(rows["contexts"])
        if "masses" in rows.schema.names:
            counts = rows["n"].to_numpy()
            masses = flatten_lists(rows["masses"])[0]
            parent_masses = flatten_lists(rows["parent_masses"])[0]
        else:
            counts = np.diff(context_offsets)
            masses = np.full(len(contexts), singleton_mass)
            parent_masses = np.zeros(len(rows) * n_samples)
        return (
            lanes[payload_offsets[:-1]],
            lanes[payload_offsets[:-1]] * 2,
            to_binary(rows["word"].to_numpy(), payload_offsets),
            to_binary(np.diff(context_offsets).astype(np.int32), payload_offsets),
            to_binary(contexts, context_offsets[payload_offsets]),
            to_binary(masses.astype(np.float32), context_offsets[payload_offsets]),
            to_binary(counts, payload_offsets),
            to_binary(parent_masses.astype(np.float32), payload_offsets * n_samples),
        )

    shard_bounds = (
        np.searchsorted(
            lane_offsets.value, [lane_range[0], lane_range[-1]], side="right"
        )
        - 1
    )
    is_in_pass = pmod("word", lit(model.n_shards)).between(*shard_bounds.tolist())
    word_stats = model.dishes.filter(is_in_pass)
    singletons = model.singles.filter(is_in_pass)
    return map_batches(word_stats, _MODEL_SCHEMA, emit_payloads).union(
        map_batches(singletons, _MODEL_SCHEMA, emit_payloads)
    )


def _assign_tokens_to_lanes(
    docs: pa.RecordBatch, lane_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each token's word, context, document index and lane."""
    words, contexts, offsets = tokenize(docs["text"])
    salts = docs["rank"].to_numpy() ^ docs["variant"].to_numpy()
    doc_idx = segment_ids(offsets)
    return words, contexts, doc_idx, assign_lanes(words, salts[doc_idx], lane_offsets)


def _build_rare_context_payloads(
    model: PitmanYorModel,
    keyed_docs: DataFrame,
    lane_offsets: Broadcast,
    frequent_contexts: Broadcast,
) -> DataFrame:
    """Build payloads with the statistics of the non-broadcast contexts that each lane needs."""
    n_samples = len(model.unknown_mass)

    def find_rare_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rechunk(batches, CHUNK_BYTES):
            _, contexts, _, lanes = _assign_tokens_to_lanes(batch, lane_offsets.value)
            is_rare = find_hashes(frequent_contexts.value, contexts) < 0
            yield lanes[is_rare], contexts[is_rare]

    def emit_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in coalesce_batches(batches, _MODEL_BATCH_BYTES):
            rows = batch.sort_by("lane")
            lanes = rows["lane"].to_numpy()
            payload_offsets = run_offsets(lanes)
            yield (
                lanes[payload_offsets[:-1]],
                lanes[payload_offsets[:-1]] * 2,
                to_binary(rows["context"].to_numpy(), payload_offsets),
                to_binary(rows["total"].to_numpy(), payload_offsets),
                to_binary(
                    flatten_lists(rows["back_off"])[0], payload_offsets * n_samples
                ),
            )

    lookup_keys = map_batches(
        keyed_docs, "lane long, context long", find_rare_contexts
    ).distinct()
    return map_batches(
        lookup_keys.join(model.rare_contexts.hint("merge"), "context"),
        _RARE_CONTEXTS_SCHEMA,
        emit_payloads,
    )


def _send_tokens(
    keyed_docs: DataFrame,
    lane_offsets: Broadcast,
    frequent_contexts: Broadcast,
    lane_range: range,
) -> DataFrame:
    """Build payloads of the tokens in ``lane_range``, sorted by word, with their document keys."""

    def emit_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in rechunk(batches, CHUNK_BYTES):
            for start in range(0, len(batch), _MAX_DOCS_PER_PAYLOAD):
                yield pack_tokens(batch[start : start + _MAX_DOCS_PER_PAYLOAD])

    def pack_tokens(docs: pa.RecordBatch) -> tuple:
        words, contexts, doc_idx, lanes = _assign_tokens_to_lanes(
            docs, lane_offsets.value
        )
        ranks = docs["rank"].to_numpy()
        variants = docs["variant"].to_numpy()
        selected = np.flatnonzero(
            (lanes >= lane_range.start) & (lanes < lane_range.stop)
        )
        order = selected[np.argsort(lanes[selected], kind="stable")]
        lanes = lanes[order].astype(np.int64)
        words = words[order]
        contexts = contexts[order]
        doc_idx = doc_idx[order]

        doc_offsets = run_offsets(lanes, doc_idx)
        payload_offsets = run_offsets(lanes)
        payload_docs = doc_idx[doc_offsets[:-1]]
        payload_doc_offsets = run_offsets(lanes[doc_offsets[:-1]])
        local_doc_idx = np.repeat(
            concat_ranges(0, np.diff(payload_doc_offsets)), np.diff(doc_offsets)
        )
        context_rows = find_hashes(frequent_contexts.value, contexts)
        context_rows[context_rows < 0] = len(frequent_contexts.value)
        tokens = (context_rows << _DOC_INDEX_BITS | local_doc_idx).astype(np.uint32)
        # Match the model's sort order so that tokens compress well and lookups are sequential.
        word_order = np.argsort(
            (segment_ids(payload_offsets) << 42)
            + (words >> 42 << 32 - _DOC_INDEX_BITS)
            + context_rows
        )
        is_rare = context_rows[word_order] == len(frequent_contexts.value)
        return (
            lanes[payload_offsets[:-1]],
            lanes[payload_offsets[:-1]] * 2 + 1,
            *run_length_encode_words(lanes, words[word_order]),
            to_binary(tokens[word_order], payload_offsets),
            to_binary(
                contexts[word_order[is_rare]],
                sizes_to_offsets(is_rare)[payload_offsets],
            ),
            to_binary(ranks[payload_docs], payload_doc_offsets),
            to_binary(variants[payload_docs], payload_doc_offsets),
        )

    return map_batches(keyed_docs, _TOKENS_SCHEMA, emit_payloads)


class _ModelShard:
    """One shard of the model. Failed lookups resolve to the last row, the "unknown" sentinel."""

    def __init__(
        self,
        model_batches: list[pa.RecordBatch],
        frequent_contexts: np.ndarray,
        totals: np.ndarray,
        back_off: np.ndarray,
        unknown_mass: np.ndarray,
        singleton_parent_mass: float,
    ) -> None:
        payloads = pa.concat_batches(model_batches)
        # This lane's rare contexts are stored after the sentinel row for unseen contexts.
        self._unseen = len(frequent_contexts)
        self._rare, first_idx = np.unique(
            unpack_column(payloads, "rare", np.int64), return_index=True
        )
        self._totals = np.append(
            totals, unpack_column(payloads, "totals", np.float64)[first_idx]
        )
        rare_back_off = unpack_column(payloads, "back_off", np.float32).reshape(
            -1, len(unknown_mass)
        )
        self._back_off = np.vstack([back_off, rare_back_off[first_idx]])

        self._words, word_idx = np.unique(
            unpack_column(payloads, "words", np.int64), return_inverse=True
        )
        self._counts = np.zeros(len(self._words) + 1, np.int64)
        np.add.at(self._counts, word_idx, unpack_column(payloads, "counts", np.int64))
        self._in_parent = np.tile(unknown_mass, (len(self._counts), 1))
        parent_masses = unpack_column(payloads, "parent_masses", np.float32).reshape(
            -1, len(unknown_mass)
        )
        has_parent_mass = parent_masses[:, 0] > 0
        self._in_parent[word_idx[has_parent_mass]] += parent_masses[has_parent_mass]
        self._in_parent[self._counts == 1] += singleton_parent_mass

        contexts = unpack_column(payloads, "contexts", np.int64)
        context_rows = find_hashes(frequent_contexts, contexts)
        context_rows[context_rows < 0] = self._rare_rows(contexts[context_rows < 0])
        bigram_keys = np.repeat(
            word_idx << CELL_SHIFT, unpack_column(payloads, "runs", np.int32)
        )
        bigram_keys |= context_rows
        order = np.argsort(bigram_keys)
        # Drop bigrams whose context has no row, since none of this lane's tokens use that context.
        order = order[(context_rows != self._unseen)[order]]
        self._cells = bigram_keys[order]
        self._masses = np.append(
            unpack_column(payloads, "masses", np.float32)[order], np.float32(0)
        )

    def _rare_rows(self, contexts: np.ndarray) -> np.ndarray:
        return self._unseen + 1 + find_sorted(self._rare, contexts)

    def score(self, payloads: pa.RecordBatch, base_total: int) -> tuple:
        """Return partial token counts and scores for each document in each payload."""
        word_idx = find_sorted(self._words, unpack_column(payloads, "words", np.int64))
        run_lengths = unpack_column(payloads, "runs", np.int32)
        packed, token_offsets = flatten_bytes(payloads["tokens"])
        tokens = packed.view(np.uint32).astype(np.int64)
        context_rows = tokens >> _DOC_INDEX_BITS
        word_rows = np.repeat(word_idx, run_lengths)
        context_rows[context_rows == self._unseen] = self._rare_rows(
            unpack_column(payloads, "rare", np.int64)
        )

        bigram_rows = find_sorted(self._cells, word_rows << CELL_SHIFT | context_rows)
        bigram_probs = self._masses[bigram_rows] / self._totals[context_rows]
        back_off = self._back_off.take(context_rows, 0)
        parent_masses = self._in_parent.take(word_rows, 0)
        probs = (
            bigram_probs
            + np.einsum("ts,ts->t", back_off, parent_masses) / back_off.shape[1]
        )

        ranks, rank_offsets = flatten_bytes(payloads["ranks"])
        first_doc_idx = np.repeat(rank_offsets[:-1] // 8, np.diff(token_offsets) // 4)
        doc_idx = first_doc_idx + (tokens & (_MAX_DOCS_PER_PAYLOAD - 1))
        counts = self._counts[word_idx]
        return (
            ranks.view(np.int64),
            unpack_column(payloads, "variants", np.int64),
            np.bincount(doc_idx),
            np.bincount(doc_idx, np.repeat(counts > 0, run_lengths)).astype(np.int64),
            np.bincount(
                doc_idx, np.repeat(np.log10((counts + 1) / base_total), run_lengths)
            ),
            np.bincount(doc_idx, np.log10(probs)),
        )
