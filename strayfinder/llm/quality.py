"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

Bag-of-n-grams models over hashed unigrams, bigrams and word shapes are fitted to the target and raw
corpora. A document's importance weight is the ratio of its probabilities under the two. Adding
Gumbel noise to the log weights and taking the top k gives a weighted sample without replacement.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from strayfinder.llm.batches import chunk_slices, sums
from strayfinder.llm.corpus import (
    add_batch_columns,
    apply_preserving_columns,
    map_batches,
    text_or_empty,
)
from strayfinder.llm.staging import stage
from strayfinder.llm.words import GOLDEN_GAMMA, WORDS_AND_MARKS, mix64, split_words

TARGET_ROWS = 100_000
# The default sample size is the number of documents with at least this log ratio per n-gram.
MIN_LOG_RATIO = -0.4
# Weights are normalized per n-gram to avoid length bias, then raised to 1 / temperature.
TEMPERATURE = 0.01

_BUCKET_BITS = 18
# Additive smoothing for every bucket of both models, which limits the influence of rare n-grams.
_PRIOR_COUNT = 8.0
_REPEAT_TOKEN_HASH = np.uint64(1 << 63 | 1)
# Character class per byte. Each punctuation mark is its own class; non-ASCII counts as lowercase.
_CHAR_CLASSES = np.array(
    [
        ord("a" if char.islower() or char > "\x7f" else "A" if char.isupper() else char)
        for char in re.sub("[0-9]", "0", "".join(map(chr, range(256))))
    ],
    np.uint64,
)
_SAMPLE_KEY_SCALE = 2.0**30
_RADIX_BITS = 16


def select_target_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int = TARGET_ROWS
) -> DataFrame:
    """Return documents whose ``labels`` all have ``quality`` 1 and never ``toxic`` 1, ignoring nulls.

    At most ``max_rows`` ids are selected, in hash order, so that they can be broadcast.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    eligible = doc_labels.filter(
        "doc_id IS NOT NULL AND quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    target_ids = eligible.select("doc_id").orderBy(xxhash64("doc_id")).limit(max_rows)
    return docs.join(broadcast(target_ids), "doc_id", "left_semi")


def fit_log_ratios(target: DataFrame, raw: DataFrame) -> np.ndarray:
    """Return each n-gram bucket's log probability ratio of ``target`` to ``raw``, using all rows."""
    target_counts = _count_ngrams(target)
    raw_counts = _count_ngrams(raw)
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((target_counts + _PRIOR_COUNT) / (expected_counts + _PRIOR_COUNT))


def resample(
    docs: DataFrame,
    target: DataFrame,
    k: int | None = None,
    temperature: float = TEMPERATURE,
    min_log_ratio: float = MIN_LOG_RATIO,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_grams``, ``log_ratio`` (the mean per n-gram), ``sample_key`` and ``selected``.

    The ``k`` documents with the highest keys are selected. ``k`` defaults to the number with a
    ``log_ratio`` of at least ``min_log_ratio``, so a clean corpus is retained in full. The noise is
    a hash of seed, id and text, so sampling is deterministic and duplicate rows tie. Ties at the
    cutoff are all selected. A null or blank text has a null ratio and key and is never selected.
    With an empty target, all other texts have equal weight.

    Ids may be null or duplicated. Empty input produces no rows, and existing columns with the same
    names as the new ones are overwritten.
    """
    if temperature <= 0:
        raise ValueError("the temperature must be positive")
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(
        fit_log_ratios(target, docs)
    )
    scored = add_batch_columns(
        docs,
        "n_grams long, log_ratio double",
        lambda texts: _score_texts(texts, log_ratios_bc.value),
        "text",
    )
    keyed = scored.withColumn(
        "sample_key", col("log_ratio") / temperature + _gumbel_noise(seed)
    )
    key = floor(col("sample_key") * _SAMPLE_KEY_SCALE)

    keys = stage(keyed.select(key.alias("key"), "log_ratio").dropna())
    if k is None:
        k = keys.filter(col("log_ratio") >= min_log_ratio).count()
    # Recomputing the scores is cheaper than shuffling the texts to join them with the staged keys.
    return keyed.withColumn(
        "selected", coalesce(key >= _kth_largest(keys, k), lit(False))
    )


def keep_resampled(docs: DataFrame, target: DataFrame, **options: float) -> DataFrame:
    """Return the documents selected by :func:`resample`, with their columns unchanged."""
    return apply_preserving_columns(
        docs, lambda df: resample(df, target, **options).filter("selected")
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unigram, bigram and word-shape buckets, and the offsets of each text.

    Tokens are case-sensitive words and runs of punctuation. A token that repeats the previous one
    is replaced with a sentinel, and a shape is the character classes of the first and last byte.
    Repeated words and all-caps text thus produce consistent features regardless of vocabulary.
    """
    words = split_words(texts, WORDS_AND_MARKS, lower=False)
    tokens = words.hashes()
    shapes = (
        _CHAR_CLASSES[words.data[words.starts]] << 8
        | _CHAR_CLASSES[words.data[words.ends - 1]]
    )
    shapes[words.ends - words.starts == 1] >>= 8
    text_starts = words.bounds[:-1][np.diff(words.bounds) > 0]
    is_repeat = tokens == np.roll(tokens, 1)
    is_repeat[text_starts] = False
    tokens[is_repeat] = shapes[is_repeat] = _REPEAT_TOKEN_HASH
    prev_tokens = np.roll(tokens, 1)
    prev_tokens[text_starts] = 0
    features = np.stack(
        [tokens, (prev_tokens * GOLDEN_GAMMA + tokens) * GOLDEN_GAMMA, mix64(shapes)]
    )
    return (features >> (64 - _BUCKET_BITS)).view(np.int64), words.bounds


def _count_ngrams(docs: DataFrame) -> np.ndarray:
    def count_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        counts = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                np.add.at(counts, _hash_ngrams(batch["text"][chunk])[0].ravel(), 1)
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        docs.select("text"), "bucket int, n long", count_partition
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["n"].to_numpy(), 1 << _BUCKET_BITS
    )


def _score_texts(
    texts: pa.Array, log_ratios: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    buckets, offsets = _hash_ngrams(texts)
    counts = len(buckets) * np.diff(offsets)
    totals = sums(log_ratios[buckets].sum(axis=0), offsets)
    return counts, pa.array(totals / np.maximum(counts, 1), mask=counts == 0)


def _gumbel_noise(seed: int) -> Column:
    bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", text_or_empty()), 12)
    return -log(-log((bits + 0.5) / 2.0**52))


def _kth_largest(keys: DataFrame, k: int) -> Column:
    """Return the smallest of the top ``k`` keys, or null, by radix select on bounded histograms."""
    key, prefix = col("key"), None
    for shift in range(64 - _RADIX_BITS, -1, -_RADIX_BITS):
        histogram = (
            keys.groupBy(shiftright(key, shift)).agg(F.count("*"), F.min(key)).collect()
        )
        if k <= 0 or not histogram:
            break
        for prefix, count, min_key in sorted(histogram, reverse=True):
            if count >= k:
                break
            k -= count
        else:
            return lit(min_key)
        if count == k:
            return lit(min_key)
        keys = keys.filter(shiftright(key, shift) == prefix)
    return lit(prefix).cast("long")
