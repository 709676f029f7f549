"""Test the Pitman-Yor model's normalization, table-count sampling and exact token counts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from strayfinder.llm import language_model, queries, seating
from strayfinder.llm import perplexity as scoring
from strayfinder.llm.bigrams import tokenize
from strayfinder.llm.language_model import PitmanYorPrior, fit_pitman_yor
from strayfinder.llm.perplexity import score_documents
from strayfinder.llm.words import mix64
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_edge_case_columns_preserved,
    make_corpus_df,
    read_table_rows,
    with_edge_case_columns,
)

KEYS = mix64(np.arange(20_000, dtype=np.uint64))


def make_markov_text(seed: int, n_steps: int) -> str:
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, states = random.Random(seed), [0]
    for _ in range(n_steps):
        states.append((3 * states[-1] + rng.randrange(3)) % 40)
    return " ".join(f"W{state}" for state in states)


TRAINING_DOCS = [
    *((seed, make_markov_text(seed, 60)) for seed in range(60)),
    (60, make_markov_text(60, 20_000)),
    *EDGE_CASE_ROWS,
]


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def assert_counts_and_base(
    rows: list, texts: list[str | None], train_texts: list[str | None]
) -> None:
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total() + len(counts) + 1
    for row, text in zip(rows, texts, strict=True):
        token_counts = [counts[token] for token in tokens(text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(count > 0 for count in token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / total) for c in token_counts), 1e-9
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def table_count_distribution(
    customers: int, discount: float, concentration: float
) -> np.ndarray:
    """Return the probability of each table count under the Chinese restaurant process (CRP)."""
    pmf = np.eye(1, customers + 1)[0]
    tables = np.arange(customers + 1)
    for n_seated in range(customers):
        new_table_probs = (
            pmf * (concentration + discount * tables) / (concentration + n_seated)
        )
        pmf = pmf - new_table_probs + np.roll(new_table_probs, 1)
    return pmf


@pytest.mark.parametrize(
    "customers", [1, 2, 9, seating.MAX_TABULATED_CUSTOMERS + 1, 3000]
)
@pytest.mark.parametrize("discount, concentration", [(0.3, 2.0), (0.9, 10.0)])
def test_gibbs_step_preserves_crp_distribution(customers, discount, concentration):
    pmf = table_count_distribution(customers, discount, concentration)
    rng = np.random.default_rng(0)
    before = rng.choice(len(pmf), len(KEYS), p=pmf)
    weights = discount * rng.gamma(concentration / discount + before)
    after = seating.TableCountSampler(discount).draw(
        np.full(len(KEYS), customers), weights, KEYS
    )
    assert after.mean() == pytest.approx(before.mean(), rel=0.02)
    assert after.std() == pytest.approx(before.std(), rel=0.05, abs=0.01)
    assert customers == 1 or (after != before).any()


@pytest.mark.parametrize("shape", [0.3, 4.0, 1e9])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = seating.gamma(np.full(len(KEYS), shape), KEYS)
    assert samples.mean() == pytest.approx(shape, rel=0.04)
    assert samples.var() == pytest.approx(shape, rel=0.1)


@pytest.fixture(scope="module")
def model(spark):
    return fit_pitman_yor(make_corpus_df(spark, TRAINING_DOCS), burn_in=1, samples=2)


def test_counts_are_exact_and_perplexity_reflects_word_order(spark, model):
    held_out_text = make_markov_text(-1000, 200)
    rows = [
        (1, held_out_text),
        (2, " ".join(sorted(held_out_text.split()))),
        (3, "never seen"),
        *EDGE_CASE_ROWS,
    ]
    actual = score_documents(
        with_edge_case_columns(make_corpus_df(spark, rows)), model
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert_counts_and_base(
        actual, [row.text for row in actual], [text for _, text in TRAINING_DOCS]
    )
    perplexity = {row.doc_id: row.perplexity for row in actual}
    assert 2.9 < perplexity[1] < 3.6 and perplexity[2] > 40
    assert_edge_case_columns_preserved(actual)


def test_conditional_probabilities_sum_to_one_for_every_context(model):
    masses = np.zeros(len(model.totals))
    dishes = model.dishes.collect()
    for dish in dishes:
        masses[np.searchsorted(model.contexts, dish.contexts)] += dish.masses
    for row in model.singles.collect():
        masses[np.searchsorted(model.contexts, row.contexts)] += (
            1 - model.prior.discount
        )
    parent_mass = np.sum([dish.parent_masses for dish in dishes], axis=0)
    parent_mass += (model.n_words - len(dishes)) * (1 - model.prior.parent_discount)
    parent_mass += (model.n_words + 1) * model.unknown_mass
    assert np.allclose(
        masses / model.totals + (model.back_off * parent_mass).mean(axis=1), 1
    )
    assert any(len(set(dish.parent_masses)) > 1 for dish in dishes)


def test_scores_do_not_depend_on_partitioning(spark, model):
    docs = make_corpus_df(spark, TRAINING_DOCS)
    sharded_model = fit_pitman_yor(
        docs.repartition(2), burn_in=1, samples=2, lane_tokens=300
    )
    assert sharded_model.n_shards > 20
    expected = sorted(row.score for row in score_documents(docs, model).collect())
    actual = sorted(
        row.score
        for row in score_documents(docs, sharded_model, lane_tokens=300).collect()
    )
    assert actual == pytest.approx(expected, rel=1e-9)


def test_contexts_with_same_hash_prefix_keep_separate_successors(spark):
    vocabulary = [f"w{i}" for i in range(5000)]
    hash_prefixes = tokenize(pa.array([" ".join(vocabulary)])).words[:-1] >> 44
    ((shared_prefix, _),) = Counter(hash_prefixes.tolist()).most_common(1)
    common, rare = (
        vocabulary[i] for i in np.flatnonzero(hash_prefixes == shared_prefix)[:2]
    )
    train_texts = [*[f"{common} follower"] * 200, f"{rare} own", "control own"]
    fitted_model = fit_pitman_yor(
        make_corpus_df(spark, enumerate(train_texts)), burn_in=0, samples=1
    )
    eval_texts = [
        f"{first} {second}"
        for first in (rare, "control")
        for second in ("follower", "own")
    ]
    actual = sorted(
        score_documents(
            make_corpus_df(spark, enumerate(eval_texts)), fitted_model
        ).collect()
    )
    assert [row.score for row in actual[:2]] == pytest.approx(
        [row.score for row in actual[2:]]
    )


@pytest.mark.parametrize("limit", [0, 15])
def test_scores_do_not_depend_on_which_contexts_are_broadcast(spark, model, limit):
    docs = make_corpus_df(spark, [*TRAINING_DOCS, (70, "unseen W1 W3 never W0 id W5")])
    capped_model = fit_pitman_yor(
        make_corpus_df(spark, TRAINING_DOCS),
        burn_in=1,
        samples=2,
        lane_tokens=300,
        broadcast_contexts=limit,
    )
    assert len(capped_model.contexts) <= limit
    assert (
        len(capped_model.contexts) + capped_model.rare_contexts.count() == model.n_words
    )
    expected = sorted(row.score for row in score_documents(docs, model).collect())
    actual = sorted(
        row.score
        for row in score_documents(docs, capped_model, lane_tokens=300).collect()
    )
    assert actual == pytest.approx(expected, rel=1e-9)


def capture_return_values(monkeypatch, module, name: str) -> list:
    """Patch a module's function and return a list that records the result of each later call."""
    original, results = getattr(module, name), []

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(module, name, spy)
    return results


def test_tokens_are_split_across_shuffles_and_sent_once(spark, model, monkeypatch):
    shuffles = capture_return_values(monkeypatch, scoring, "_send_tokens")
    rows = score_documents(
        make_corpus_df(spark, TRAINING_DOCS[:60]), model, lane_tokens=300
    ).collect()
    tokens_per_shuffle = [
        df.agg(F.sum(length("tokens"))).first()[0] // 4 for df in shuffles
    ]
    assert sum(tokens_per_shuffle) == sum(row.n_tokens for row in rows) == 60 * 62
    assert max(tokens_per_shuffle) < 0.7 * sum(tokens_per_shuffle)


def test_scores_do_not_depend_on_the_number_of_passes(spark, model):
    docs = make_corpus_df(spark, TRAINING_DOCS)
    one_pass_scores, three_pass_scores = (
        sorted(row.score for row in score_documents(docs, model, 300, passes).collect())
        for passes in (1, 3)
    )
    assert three_pass_scores == pytest.approx(one_pass_scores, rel=1e-9)
    with pytest.raises(ValueError, match="pass"):
        score_documents(docs, model, passes=0)


def test_gibbs_sweeps_skip_contexts_with_fixed_table_counts(spark, monkeypatch):
    recount_dfs = capture_return_values(monkeypatch, language_model, "_recount")
    texts = ["said twice", "said twice", " ".join(f"once{i}" for i in range(50))]
    fitted_model = fit_pitman_yor(
        make_corpus_df(spark, enumerate(texts)), burn_in=0, samples=1
    )
    assert [df.count() for df in recount_dfs] == [3]
    assert len(fitted_model.contexts) == 53


def test_handles_empty_input_and_rejects_invalid_prior(spark):
    empty_model = fit_pitman_yor(make_corpus_df(spark, []), burn_in=0, samples=1)
    assert score_documents(make_corpus_df(spark, []), empty_model).collect() == []
    (row,) = score_documents(
        make_corpus_df(spark, [(1, "all unknown")]), empty_model
    ).collect()
    assert row[2:] == pytest.approx((3, 0, 0, 0, 1), abs=1e-6)
    with pytest.raises(ValueError, match="discounts"):
        PitmanYorPrior(discount=1)


def test_query_excludes_held_out_fold_from_training(spark, typical):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(typical, "documents")
    }
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(b"%d" % doc_id) % 7 != 2
    }
    rows = queries.language_model_scores(spark, typical).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: doc_id not in train_texts for doc_id in texts
    }
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens(text)) for text in train_texts.values())
    }
    assert_counts_and_base(
        rows, [texts[row.doc_id] for row in rows], list(train_texts.values())
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
