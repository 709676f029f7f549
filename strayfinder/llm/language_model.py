"""Fit a hierarchical Pitman-Yor language model (Teh, 2006) to a whole corpus.

In Chinese restaurant process terms, each context (the preceding token) is a restaurant, the tokens
that follow it are customers, and their word types are dishes. Each table adds one customer to a
shared parent restaurant, whose base distribution is uniform over the vocabulary plus "unknown".

The seating arrangement is sampled with blocked Gibbs sampling. Given one auxiliary gamma variable
per restaurant, the dishes are independent, so a sweep maps over a DataFrame with one row per word,
resamples that word's table counts in every restaurant, and aggregates the totals by restaurant.
A singleton always occupies exactly one table, so sweeps skip the bigrams and words that occur once,
as well as restaurants that contain only singletons.

Every context has its own restaurant, keyed by its 64-bit hash, with totals stored in a distributed
DataFrame. Totals for the most frequent contexts are broadcast; the rest are joined on context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    lit,
    size,
    struct,
    transform,
    zip_with,
)

from strayfinder.llm.batches import (
    flatten_lists,
    coalesce_batches,
    segment_ids,
    sums,
    to_lists,
)
from strayfinder.llm.bigrams import (
    TOKENS_PER_LANE,
    count_bigrams,
    estimate_num_shards,
    find_hashes,
    plan_lanes,
)
from strayfinder.llm.corpus import map_batches
from strayfinder.llm.seating import TableCountSampler, gamma
from strayfinder.llm.staging import RollingTable, stage
from strayfinder.llm.words import GOLDEN_GAMMA, mix64

# Maximum number of restaurants to broadcast. Affects only the join strategy, not the results.
MAX_BROADCAST_CONTEXTS = (1 << 20) - 1

_SWEEP_BATCH_BYTES = 4 << 20
_SEATING_SCHEMA = (
    "word long, n long, singles long, contexts array<long>, counts array<long>, "
    "tables array<long>, parent_customers long, parent_tables long, table_sums array<long>, "
    "parent_masses array<double>"
)


@dataclass(frozen=True)
class PitmanYorPrior:
    """Discount and concentration hyperparameters for the context restaurants and their parent."""

    discount: float = 0.9
    concentration: float = 10.0
    parent_discount: float = 0.7
    parent_concentration: float = 10.0

    def __post_init__(self) -> None:
        discounts = self.discount, self.parent_discount
        concentrations = self.concentration, self.parent_concentration
        if max(discounts) >= 1 or min(discounts + concentrations) <= 0:
            raise ValueError(
                "discounts lie between 0 and 1, and concentrations above 0"
            )


@dataclass(frozen=True)
class PitmanYorModel:
    """Posterior seating samples. In sample ``s``, the probability of a word given a context is::

        mass / totals[context] + back_off[context, s] * (parent_mass[s] + unknown_mass[s])

    ``singles`` lists the ``contexts`` that each word follows exactly once, where its mass is
    ``1 - discount``. ``dishes`` holds the words that occur more than once: their ``parent_masses``,
    and their remaining ``contexts`` with the mean ``masses`` and total count ``n`` in those
    contexts. Both DataFrames grow with the corpus and stay distributed.

    ``totals`` and ``back_off`` have one row for each of the sorted frequent ``contexts``, plus a
    final row for unseen contexts. ``rare_contexts`` holds every other ``context`` with its
    ``total`` and ``back_off``. It also stays distributed, and is None if no context is rare.
    """

    dishes: DataFrame
    singles: DataFrame
    rare_contexts: DataFrame | None
    prior: PitmanYorPrior
    contexts: np.ndarray
    totals: np.ndarray
    back_off: np.ndarray
    unknown_mass: np.ndarray
    n_tokens: int
    n_words: int
    n_shards: int


def fit_pitman_yor(
    docs: DataFrame,
    prior: PitmanYorPrior = PitmanYorPrior(),
    burn_in: int = 2,
    samples: int = 3,
    seed: int = 0,
    lane_tokens: int = TOKENS_PER_LANE,
    broadcast_contexts: int = MAX_BROADCAST_CONTEXTS,
) -> PitmanYorModel:
    """Fit the model on all tokens in ``text``, retaining ``samples`` sweeps after ``burn_in``.

    No word or bigram is pruned. Duplicate rows are all counted, a null text adds only an end token,
    and empty input gives an empty vocabulary. The result does not depend on partitioning.
    """
    if samples < 1 or burn_in < 0:
        raise ValueError(
            "at least one sample is needed, after any number of other sweeps"
        )
    if not 0 <= broadcast_contexts <= MAX_BROADCAST_CONTEXTS:
        raise ValueError(
            f"between 0 and {MAX_BROADCAST_CONTEXTS} contexts can be broadcast"
        )
    n_shards = estimate_num_shards(docs, lane_tokens)
    bigrams = stage(count_bigrams(docs, plan_lanes(docs, n_shards, lane_tokens)))
    seating_store = RollingTable()
    restaurant_store = RollingTable()
    seating = seating_store.write(_init_seating(bigrams, prior))
    initial_restaurants = stage(_init_restaurants(bigrams, seating))
    n_tokens, rare_threshold = _count_customers(initial_restaurants, broadcast_contexts)
    is_fixed = col("customers") == col("singles")
    active_restaurants = initial_restaurants.filter(~is_fixed)
    _, join_threshold = _count_customers(active_restaurants, broadcast_contexts)
    needs_join = col("customers") <= join_threshold
    rare_bigrams = (
        stage(_bigrams_in_restaurants(seating, active_restaurants.filter(needs_join)))
        if join_threshold
        else None
    )
    n_singleton_words = n_tokens - (
        seating.agg(F.sum(col("n") + col("singles"))).first()[0] or 0
    )
    n_words, parent_customers, parent_tables = _compute_parent_totals(
        seating, n_singleton_words
    )

    rng = np.random.default_rng(seed)
    parent_totals = []
    unknown_mass = []
    for sweep in range(burn_in + samples):
        keep_sample = sweep >= burn_in
        parent_counts = n_words, parent_customers, parent_tables
        frequent_restaurants = _collect_restaurants(
            active_restaurants.filter(~needs_join).select("context", "tables")
        )
        sweep_input = _with_rare_tables(
            seating, rare_bigrams, active_restaurants.filter(needs_join)
        )
        seating = seating_store.write(
            _run_gibbs_sweep(
                sweep_input,
                frequent_restaurants,
                *parent_counts,
                prior,
                rng,
                keep_sample,
            )
        )
        active_restaurants = restaurant_store.write(
            _recount(active_restaurants, seating, keep_sample)
        )
        _, parent_customers, parent_tables = _compute_parent_totals(
            seating, n_singleton_words
        )
        if keep_sample:
            parent_totals.append(float(prior.parent_concentration + parent_customers))
            unknown_mass.append(_base_mass(n_words, parent_tables, prior))

    fixed_restaurants = initial_restaurants.filter(is_fixed).withColumn(
        "kept", array_repeat("tables", samples)
    )
    restaurants = active_restaurants.unionByName(fixed_restaurants)
    is_rare = col("customers") <= rare_threshold
    total = prior.concentration + col("customers").cast("double")
    new_table_probs = transform(
        "kept",
        lambda n_tables: (prior.concentration + prior.discount * n_tables) / total,
    )
    back_off = zip_with(
        new_table_probs,
        lit(parent_totals),
        lambda prob, parent_total: prob / parent_total,
    )
    columns = (
        "context",
        total.alias("total"),
        back_off.cast("array<float>").alias("back_off"),
    )
    frequent_restaurants = _collect_restaurants(
        restaurants.filter(~is_rare).select(*columns)
    )
    back_offs = np.append(
        flatten_lists(frequent_restaurants["back_off"])[0],
        1 / np.float32(parent_totals),
    )
    mean_discount = prior.discount / samples
    masses = zip_with(
        "counts",
        "table_sums",
        lambda count, table_sum: count - mean_discount * table_sum,
    )
    return PitmanYorModel(
        dishes=seating.select(
            "word", "n", "parent_masses", "contexts", masses.alias("masses")
        ),
        singles=bigrams.select("word", col("once").alias("contexts")),
        rare_contexts=(
            restaurants.filter(is_rare).select(*columns) if rare_threshold else None
        ),
        prior=prior,
        contexts=frequent_restaurants["context"].to_numpy(),
        totals=np.append(frequent_restaurants["total"].to_numpy(), prior.concentration),
        back_off=back_offs.reshape(-1, samples),
        unknown_mass=np.array(unknown_mass),
        n_tokens=n_tokens,
        n_words=n_words,
        n_shards=n_shards,
    )


def _total(values: Column | str) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _init_seating(bigrams: DataFrame, prior: PitmanYorPrior) -> DataFrame:
    """Build one row per repeated word, estimating table counts from its bigram counts alone."""
    parts = bigrams.select(
        "word",
        size("once").cast("long").alias("singles"),
        arrays_zip("contexts", "counts").alias("cells"),
        "is_whole",
    )
    merged_parts = (
        parts.filter("NOT is_whole")
        .groupBy("word")
        .agg(
            F.sum("singles").alias("singles"),
            flatten(collect_list("cells")).alias("cells"),
        )
    )
    words = parts.filter("is_whole").drop("is_whole").union(merged_parts)
    tables = transform("cells.counts", lambda count: ceil(count**prior.discount))
    return words.filter("singles > 1 OR size(cells) > 0").select(
        "word",
        _total("cells.counts").alias("n"),
        "singles",
        "cells.contexts",
        "cells.counts",
        tables.alias("tables"),
        (col("singles") + _total(tables)).alias("parent_customers"),
        lit(1).cast("long").alias("parent_tables"),
        array_repeat(lit(0).cast("long"), size("cells")).alias("table_sums"),
        array().cast("array<double>").alias("parent_masses"),
    )


def _cells(seating: DataFrame, *array_columns: str) -> DataFrame:
    return seating.select(inline(arrays_zip("contexts", *array_columns)))


def _init_restaurants(bigrams: DataFrame, seating: DataFrame) -> DataFrame:
    """Count ``customers`` and ``tables`` per ``context``; ``singles`` is the fixed part of both.

    ``kept`` starts empty and accumulates the table count of each retained sample.
    """
    singletons = bigrams.selectExpr(
        "explode(once) AS context", "1L AS n", "1L AS tables", "1L AS lone"
    )
    bigram_counts = singletons.union(
        _cells(seating, "counts", "tables").withColumn("lone", lit(0))
    )
    return bigram_counts.groupBy("context").agg(
        F.sum("n").alias("customers"),
        F.sum("lone").alias("singles"),
        F.sum("tables").alias("tables"),
        array().cast("array<long>").alias("kept"),
    )


def _recount(
    restaurants: DataFrame, seating: DataFrame, keep_sample: bool
) -> DataFrame:
    """Recompute each restaurant's table count from a new seating arrangement."""
    bigram_tables = _cells(seating, "tables").toDF("context", "drawn")
    context_tables = bigram_tables.groupBy("context").agg(F.sum("drawn").alias("drawn"))
    tables = col("singles") + coalesce("drawn", lit(0))
    table_samples = array_append("kept", tables) if keep_sample else col("kept")
    joined = restaurants.join(context_tables.hint("merge"), "context", "left")
    return joined.withColumns({"tables": tables, "kept": table_samples}).drop("drawn")


def _count_customers(restaurants: DataFrame, n_broadcast: int) -> tuple[int, int]:
    """Return the total customer count and the largest outside the top ``n_broadcast``, or 0."""
    histogram = restaurants.groupBy("customers").count().toArrow().sort_by("customers")
    customers, counts = (column.to_numpy()[::-1] for column in histogram.columns)
    return int(customers @ counts), int(
        customers[counts.cumsum() > n_broadcast].max(initial=0)
    )


def _collect_restaurants(restaurants: DataFrame) -> pa.Table:
    return restaurants.toArrow().sort_by("context")


def _bigrams_in_restaurants(seating: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return the ``word`` and ``context`` of each repeated bigram in the given restaurants."""
    bigrams = seating.select("word", explode("contexts").alias("context"))
    return bigrams.join(restaurants.hint("merge"), "context", "left_semi")


def _with_rare_tables(
    seating: DataFrame, rare_bigrams: DataFrame | None, rare_restaurants: DataFrame
) -> DataFrame:
    """Add each word's non-broadcast contexts and the total table count of each context."""
    if rare_bigrams is None:
        empty_array = array().cast("array<long>")
        return seating.withColumns(
            {"rare_contexts": empty_array, "rare_tables": empty_array}
        )
    rare_by_word = (
        rare_bigrams.join(rare_restaurants.hint("merge"), "context")
        .groupBy("word")
        .agg(collect_list(struct("context", "tables")).alias("rare"))
        .selectExpr(
            "word", "rare.context AS rare_contexts", "rare.tables AS rare_tables"
        )
    )
    return seating.join(rare_by_word.hint("merge"), "word", "left")


def _compute_parent_totals(seating: DataFrame, n_singleton_words: int) -> list[int]:
    """Count the parent's dishes, customers and tables. A singleton word adds one to each."""
    totals = seating.agg(
        F.count("*"), F.sum("parent_customers"), F.sum("parent_tables")
    ).first()
    return [n_singleton_words + (total or 0) for total in totals]


def _base_mass(n_words: int, parent_tables: int, prior: PitmanYorPrior) -> float:
    """Return the parent's new-table mass per word, counting "unknown" as a word."""
    return (prior.parent_concentration + prior.parent_discount * parent_tables) / (
        n_words + 1
    )


def _sample_table_weights(
    contexts: np.ndarray, tables: np.ndarray, prior: PitmanYorPrior, salt: np.uint64
) -> np.ndarray:
    """Sample each restaurant's table weight, seeded by context so all nodes get the same value."""
    keys = mix64(contexts.view(np.uint64) ^ salt)
    draws = gamma(prior.concentration / prior.discount + tables, keys)
    return (prior.discount * draws).astype(np.float32)


def _run_gibbs_sweep(
    seating: DataFrame,
    frequent_restaurants: pa.Table,
    n_words: int,
    parent_customers: int,
    parent_tables: int,
    prior: PitmanYorPrior,
    rng: np.random.Generator,
    keep_sample: bool,
) -> DataFrame:
    """Run one sweep: sample each word's parent probability, then its table counts at both levels.

    A restaurant with ``T`` tables weights each by ``discount * g``, where ``g`` is drawn from
    ``Gamma(concentration / discount + T)``. The parent's probabilities are a Dirichlet draw whose
    normalizer, the sum of gammas over all words, is approximated by its mean.
    """
    context_salt = rng.integers(2**64, dtype=np.uint64)
    frequent_contexts, tables = (
        column.to_numpy() for column in frequent_restaurants.columns
    )
    weight_lookup = frequent_contexts, _sample_table_weights(
        frequent_contexts, tables, prior, context_salt
    )
    broadcast_lookup = seating.sparkSession.sparkContext.broadcast(weight_lookup)
    parent_shape = prior.parent_concentration / prior.parent_discount + parent_tables
    parent_weight = prior.parent_discount * rng.gamma(parent_shape) / (n_words + 1)
    base_mass = _base_mass(n_words, parent_tables, prior)
    salts = rng.integers(2**64, size=3, dtype=np.uint64)

    def get_table_weights(contexts: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        rare_contexts, first_indices = np.unique(
            flatten_lists(batch["rare_contexts"])[0], return_index=True
        )
        rare_tables = flatten_lists(batch["rare_tables"])[0][first_indices]
        indices = find_hashes(broadcast_lookup.value[0], contexts)
        weights = np.empty(len(contexts))
        weights[indices >= 0] = broadcast_lookup.value[1][indices[indices >= 0]]
        rare_weights = _sample_table_weights(
            rare_contexts, rare_tables, prior, context_salt
        )
        weights[indices < 0] = rare_weights[
            np.searchsorted(rare_contexts, contexts[indices < 0])
        ]
        return weights

    def resample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        context_sampler = TableCountSampler(prior.discount)
        parent_sampler = TableCountSampler(prior.parent_discount)
        for batch in coalesce_batches(batches, _SWEEP_BATCH_BYTES):
            keys = mix64(batch["word"].to_numpy().view(np.uint64) ^ salts[:, None])
            word_parent_customers = batch["parent_customers"].to_numpy()
            word_parent_tables = batch["parent_tables"].to_numpy()
            parent_probs = (
                gamma(
                    word_parent_customers - prior.parent_discount * word_parent_tables,
                    keys[0],
                )
                + base_mass
            )
            parent_probs /= prior.parent_concentration + parent_customers

            contexts, offsets = flatten_lists(batch["contexts"])
            counts = flatten_lists(batch["counts"])[0]
            word_indices = segment_ids(offsets)
            bigram_keys = (
                keys[1][word_indices] + contexts.astype(np.uint64) * GOLDEN_GAMMA
            )
            sampled_tables = context_sampler.draw(
                counts,
                get_table_weights(contexts, batch) * parent_probs[word_indices],
                bigram_keys,
            )
            word_parent_customers = batch["singles"].to_numpy() + sums(
                sampled_tables, offsets
            )
            word_parent_tables = parent_sampler.draw(
                word_parent_customers, np.full(len(batch), parent_weight), keys[2]
            )

            table_sums = batch["table_sums"]
            masses = batch["parent_masses"]
            if keep_sample:
                table_sums = to_lists(
                    flatten_lists(table_sums)[0] + sampled_tables, offsets
                )
                mass_samples = flatten_lists(masses)[0].reshape(len(batch), -1)
                mass_samples = np.column_stack(
                    [
                        mass_samples,
                        word_parent_customers
                        - prior.parent_discount * word_parent_tables,
                    ]
                )
                masses = to_lists(
                    mass_samples.ravel(),
                    np.arange(len(batch) + 1) * mass_samples.shape[1],
                )
            passthrough_columns = batch.select(
                ["word", "n", "singles", "contexts", "counts"]
            ).columns
            yield *passthrough_columns, to_lists(
                sampled_tables, offsets
            ), word_parent_customers, word_parent_tables, table_sums, masses

    return map_batches(seating.drop("tables"), _SEATING_SCHEMA, resample_batches)
