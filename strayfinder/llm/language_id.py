"""Hierarchical language identification: predict the family, then the language within that family.

Each stage is a one-vs-one ensemble of linear support vector machines (SVMs) over hashed byte
n-grams. Closely related languages thus get dedicated classifiers that focus on their differences.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    create_map,
    lit,
    make_valid_utf8,
    row_number,
    when,
    xxhash64,
)

from strayfinder.llm.batches import (
    sizes_to_offsets,
    flatten_bytes,
    segment_ids,
    concat_ranges,
    run_offsets,
    sums,
)
from strayfinder.llm.corpus import add_batch_columns
from strayfinder.llm.words import GOLDEN_GAMMA, read_uint64_windows

UNDETERMINED = "und"
SAMPLE_ROWS = 1000
# Caps the size of the broadcast model; each classifier takes 256 KiB.
MAX_CLASSIFIERS = 1024

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS = 16
_NGRAM_SIZES = (2, 3, 4)
_LETTERS_ONLY_TABLE = bytes(
    b if b > 127 or bytes([b]).isalpha() else 32 for b in range(256)
)
# Each training text is augmented with excerpts of these character lengths to help on short texts.
_EXCERPT_LENGTHS = (8, 12, 16, 32, 64)
_SVM_COST = 1.0
_EPOCHS = 6
# Chosen so that a text on an SVM's margin gets a confidence of 0.95.
_CONFIDENCE_SCALE = 3.0


class LanguageIdModel(NamedTuple):
    """The trained languages grouped by family, and the SVM weights of each one-vs-one ensemble."""

    families: list[list[str]]
    between_families: np.ndarray
    within_family: list[np.ndarray]


class _SparseVectors(NamedTuple):
    """L2-normalized sparse vectors in CSR layout."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> _SparseVectors:
        sizes = np.diff(self.bounds)[rows]
        indices = concat_ranges(self.bounds[rows], sizes)
        return _SparseVectors(
            self.features[indices], self.values[indices], sizes_to_offsets(sizes)
        )


def fit_language_id_model(
    labelled_docs: DataFrame,
    families: Mapping[str, Iterable[str]] = LANGUAGE_FAMILIES,
    sample_rows: int = SAMPLE_ROWS,
) -> LanguageIdModel:
    """Fit a model on ``labelled_docs`` (``text``, ``lang``), training the classifiers in parallel.

    Each classifier uses at most ``sample_rows`` distinct texts per class, sampled by hash.
    Rows with a null ``lang`` or no letters are ignored.
    """
    valid_df = labelled_docs.select(
        _text_if_has_letters().alias("text"), "lang"
    ).dropna()
    counts_df = valid_df.groupBy("lang").agg(approx_count_distinct("text"))
    counts = dict(counts_df.limit(MAX_CLASSIFIERS + 2).collect())
    family_by_lang = {
        lang: (name,) for name, members in families.items() for lang in members
    }
    langs_by_family: dict[object, list[str]] = {}
    for lang in sorted(counts):
        langs_by_family.setdefault(family_by_lang.get(lang, lang), []).append(lang)
    groups = list(langs_by_family.values())

    ensemble_classes = [groups, *([[lang] for lang in group] for group in groups)]
    ensemble_pairs = [list(combinations(classes, 2)) for classes in ensemble_classes]
    class_pairs = [pair for pairs in ensemble_pairs for pair in pairs]
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"these languages need over {MAX_CLASSIFIERS} machines; name their families"
        )
    weights = np.zeros((len(class_pairs), 1 << _FEATURE_BITS), np.float32)
    if class_pairs:
        examples = _build_training_examples(
            _sample_per_language(valid_df, counts, sample_rows),
            class_pairs,
            sample_rows,
        )
        weights_df = examples.groupBy("machine").applyInArrow(
            _train_svm, "machine int, weights binary"
        )
        for classifier_id, weight_bytes in weights_df.collect():
            weights[classifier_id] = np.frombuffer(weight_bytes, np.float32)
    between, *within = np.split(
        weights, np.cumsum([len(pairs) for pairs in ensemble_pairs])[:-1]
    )
    return LanguageIdModel(groups, between, within)


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the full text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Voting ties go to the class with the largest minimum pairwise margin.

    Duplicate rows get the same prediction, empty input returns no rows, and existing columns with
    the output names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return add_batch_columns(
        docs,
        "lang_pred string, score double",
        lambda texts: _predict(texts, LanguageIdModel(*broadcast_model.value)),
        _text_if_has_letters(),
    )


def _text_if_has_letters() -> Column:
    return when(col("text").rlike(r"\p{L}"), make_valid_utf8("text"))


def _sample_per_language(
    df: DataFrame, counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Sample slightly more than ``sample_size`` distinct texts per language, ranked in ``place``."""
    fractions = create_map(
        *(lit(v) for lang, n in counts.items() for v in (lang, 1.3 * sample_size / n))
    )
    uniform_hash = xxhash64("text") / 2.0**64 + 0.5
    sample_df = df.filter(uniform_hash <= fractions[col("lang")]).distinct()
    window = Window.partitionBy("lang").orderBy(uniform_hash, "text")
    return sample_df.withColumn("place", row_number().over(window))


def _build_training_examples(
    sample_df: DataFrame, class_pairs: list[tuple[list[str], ...]], sample_size: int
) -> DataFrame:
    """Label each classifier's texts, splitting each class's row quota evenly across its languages."""
    assignments = [
        (classifier_id, lang, label, max(sample_size // len(langs), 1))
        for classifier_id, classes in enumerate(class_pairs)
        for label, langs in zip((1, -1), classes)
        for lang in langs
    ]
    assignments_df = sample_df.sparkSession.createDataFrame(
        pa.table(
            list(map(list, zip(*assignments))),
            names=["machine", "lang", "side", "quota"],
        )
    )
    return sample_df.join(broadcast(assignments_df), "lang").filter("place <= quota")


def _train_svm(examples: pa.Table) -> pa.Table:
    """Train one SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("lang", "ascending"), ("place", "ascending")])
    rng = np.random.default_rng(0)
    rows = []
    for text, label in zip(examples["text"].to_pylist(), examples["side"].to_pylist()):
        starts = rng.integers(np.maximum(len(text) - np.array(_EXCERPT_LENGTHS), 1))
        excerpts = [
            text[start : start + size] for start, size in zip(starts, _EXCERPT_LENGTHS)
        ]
        features, values, offsets = _vectorize(pa.array([text, *excerpts]))
        rows += [(features[a:b], label * values[a:b]) for a, b in pairwise(offsets)]

    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(rows)
    ridge = 0.5 / _SVM_COST
    for _ in range(_EPOCHS):
        for row in rng.permutation(len(rows)).tolist():
            features, values = rows[row]
            gradient = float(weights.take(features) @ values) - 1 + ridge * duals[row]
            step = max(-gradient / (1 + ridge), -duals[row])
            if step:
                duals[row] += step
                weights[features] += step * values
    classifier_id = examples["machine"][:1].cast(pa.int32())
    return pa.table({"machine": classifier_id, "weights": [weights.tobytes()]})


def _vectorize(texts: pa.Array) -> _SparseVectors:
    """Encode each text as the square roots of the relative frequencies of its hashed n-grams."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = flatten_bytes(pc.binary_join_element_wise(" ", lowercased, " ", ""))
    letters = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY_TABLE), np.uint8)
    windows = read_uint64_windows(letters)[:-1].copy()
    key_type = np.min_scalar_type(len(texts) << _FEATURE_BITS)
    row_prefixes = (segment_ids(offsets) << _FEATURE_BITS).astype(key_type)
    keys = []
    for size in _NGRAM_SIZES:
        ngrams = windows & ((1 << 8 * size) - 1)
        hashed = ((ngrams * GOLDEN_GAMMA) >> (64 - _FEATURE_BITS)).astype(
            key_type
        ) | row_prefixes
        keys.append(
            hashed[: 1 - size][row_prefixes[: 1 - size] == row_prefixes[size - 1 :]]
        )
    sorted_keys = np.sort(np.concatenate(keys))
    runs = run_offsets(sorted_keys)
    unique_keys = sorted_keys[runs[:-1]]
    counts = np.diff(runs).astype(np.float32)
    offsets = np.searchsorted(unique_keys >> _FEATURE_BITS, np.arange(len(texts) + 1))
    frequencies = counts / np.repeat(sums(counts, offsets), np.diff(offsets))
    return _SparseVectors(unique_keys.astype(np.uint16), np.sqrt(frequencies), offsets)


def _vote_one_vs_one(
    vectors: _SparseVectors, weights: np.ndarray, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top-voted class and the confidence of its minimum pairwise margin."""
    n_rows = len(vectors.bounds) - 1
    margins = np.full((n_rows, n_classes, n_classes), np.inf)
    for svm_weights, (i, j) in zip(weights, combinations(range(n_classes), 2)):
        margin = sums(
            svm_weights.take(vectors.features) * vectors.values, vectors.bounds
        )
        margins[:, i, j], margins[:, j, i] = margin, -margin
    confidence = 0.5 + 0.5 * np.tanh(_CONFIDENCE_SCALE / 2 * margins.min(axis=2))
    predictions = ((margins > 0).sum(axis=2) + confidence).argmax(axis=1)
    return predictions, confidence[np.arange(n_rows), predictions]


def _predict(texts: pa.Array, model: LanguageIdModel) -> tuple[np.ndarray, np.ndarray]:
    langs = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    valid_indices = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
    if not model.families or not len(valid_indices):
        return langs, scores
    vectors = _vectorize(texts.drop_null())
    family_ids, family_confidence = _vote_one_vs_one(
        vectors, model.between_families, len(model.families)
    )
    for family_id in np.unique(family_ids):
        rows = np.flatnonzero(family_ids == family_id)
        members = model.families[family_id]
        predictions, confidence = _vote_one_vs_one(
            vectors.take(rows), model.within_family[family_id], len(members)
        )
        langs[valid_indices[rows]] = np.array(members, object)[predictions]
        scores[valid_indices[rows]] = family_confidence[rows] * confidence
    return langs, scores
