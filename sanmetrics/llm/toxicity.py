"""Detect toxic passages as maximal-scoring segments and use them to score documents.

- A word's score is the log-odds of the word and its stems in toxic versus clean documents, under
  Dirichlet priors (Monroe, Colaresi and Quinn, 2008). Words without evidence score just below 0.
- One linear scan finds all maximal-scoring segments (Ruzzo and Tompa, 1999).
- Clean text of ``n`` words contains about ``K n exp(-lambda S)`` segments scoring at least ``S``
  (Karlin and Altschul, 1990). Statistically significant segments are reported as passages. Their
  surprise values are summed, and a Gumbel curve maps the total to a probability.

``K``, ``lambda`` and the curve are fitted on a holdout set.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    desc,
    least,
    lit,
    log,
    make_valid_utf8,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from sanmetrics.llm.batches import (
    Columns,
    limit_batch_size,
    build_list_array,
    map_batches,
    columns_to_numpy,
)
from sanmetrics.llm.corpus import is_unique
from sanmetrics.llm.texts import Words, hash_ngrams, hash_spans, split_unicode_words
from sanmetrics.session import checkpoint

THRESHOLD = 0.3
MAX_EXAMPLES = 100_000
MAX_FEATURES = 1 << 18
STEM_BYTES = (5, 8)
CONTEXT_WORDS = 2
MAX_COUNT_PER_TEXT = 3
REPEAT_PENALTY = 2.0
PRIOR_COUNT = 1.0
PRIOR_SHARE = 0.002
MIN_LOG_ODDS = 0.5
MIN_SEGMENT_SCORE = 2.0
SIGNIFICANCE = 0.05

_CALIBRATION_FOLDS = 5
_PASSAGES_SCHEMA = "array<struct<start long, end long, score double, p_value double>>"
_COUNT_COLUMNS = ("clean", "toxic", "spare_clean", "spare_toxic")


class Lexicon(NamedTuple):
    """Log-odds of hashed words and stems; ``others`` is the out-of-vocabulary score."""

    features: np.ndarray
    log_odds: np.ndarray
    others: float


class NullDistribution(NamedTuple):
    """Null model: ``rate * exp(-decay * S)`` segments per clean word score at least ``S``."""

    rate: float
    decay: float

    def surprise(self, scores: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the negative log of each score's expected count, or 0 if not significant."""
        surprise = self.decay * scores - np.log(self.rate * n_words)
        return np.where(
            surprise >= -math.log(-math.log1p(-SIGNIFICANCE)), surprise, 0.0
        )


class CalibrationCurve(NamedTuple):
    """Gumbel curve bounded below by ``floor``, the toxicity rate of texts with no passages."""

    floor: float
    location: float
    scale: float

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        """Return the probability that a text is toxic, given its total surprise."""
        cdf = np.exp(-np.exp((self.location - np.log1p(surprise)) / self.scale))
        return self.floor + (1 - self.floor) * cdf * (surprise > 0)


class ToxicityModel(NamedTuple):
    """Fitted scoring parameters, with at most ``MAX_FEATURES`` words and stems."""

    lexicon: Lexicon
    tail: NullDistribution
    curve: CalibrationCurve


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train on the full texts whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Identical texts are deduplicated and count as toxic if at least half their labels are toxic.
    Inputs over ``max_examples`` are sampled by text hash. Rows with a null id, text or label are
    ignored. With no examples, the model finds no passages and gives every text a low score.
    """
    examples = _build_training_examples(docs, labels, max_examples)
    counts = checkpoint(_aggregate_feature_counts(examples))
    schema = "toxic boolean, n_words long, segments array<struct<score double>>"
    score_batch = partial(_score_calibration_batch, _build_lexicon(counts))
    tail, curve = _calibrate(
        map_batches(examples.where("spare"), score_batch, schema).toArrow()
    )
    pooled = counts.selectExpr(
        "feature", "clean + spare_clean clean", "toxic + spare_toxic toxic"
    )
    return ToxicityModel(_build_lexicon(pooled), tail, curve)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` from 0 to 1, and significant ``passages``.

    Passage offsets are zero-based, end-exclusive code point indices. Texts with no passages,
    including null and empty texts, get the model's minimum score. Duplicate rows and null ids
    are preserved.
    """
    return docs.select("doc_id", _toxicity_column(docs, model).alias("it")).select(
        "doc_id", "it.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``. Preserves all columns and does not shuffle."""
    return docs.where(_toxicity_column(docs, model)["score"] < threshold)


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the first index, last index and sum of each maximal-scoring segment in linear time."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    run_bounds = np.flatnonzero(
        np.diff(scores > 0, prepend=False, append=False)
    ).reshape(-1, 2)
    # Each entry also points to the nearest earlier entry with a lower starting prefix sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for (first, stop), (start_sum, end_sum) in zip(
        run_bounds.tolist(), prefix_sums[run_bounds].tolist()
    ):
        idx = len(stack) - 1
        while True:
            while idx >= 0 and stack[idx][2] >= start_sum:
                idx = stack[idx][4]
            if idx < 0 or stack[idx][3] >= end_sum:
                break
            first, _, start_sum, _, prev_idx = stack[idx]
            del stack[idx:]
            idx = prev_idx
        stack.append((first, stop, start_sum, end_sum, idx))
    return [
        (first, stop - 1, end_sum - start_sum)
        for first, stop, start_sum, end_sum, _ in stack
    ]


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return examples with ``text``, ``toxic`` and a ``spare`` flag for the calibration holdout."""
    texts = (
        docs.select("doc_id", "text").dropna().withColumn("digest", xxhash64("text"))
    )
    labels = labels.select("doc_id", col("toxic").cast("int")).where("toxic IN (0, 1)")
    votes = labels.groupBy("doc_id").agg(avg("toxic").alias("vote"))
    deduplicated = checkpoint(
        texts.join(votes, "doc_id")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), (avg("vote") >= 0.5).alias("toxic"))
    )
    hash_fraction = pmod(xxhash64("digest"), lit(2**40)) / 2**40
    sampled = deduplicated.where(hash_fraction * deduplicated.count() < max_examples)
    selected = checkpoint(sampled.orderBy("digest").limit(max_examples))
    examples = texts.join(broadcast(selected), ["doc_id", "digest"])
    if not is_unique(docs, "doc_id"):
        examples = examples.dropDuplicates(["digest"])
    return examples.select(
        make_valid_utf8("text").alias("text"),
        "toxic",
        (pmod("digest", lit(_CALIBRATION_FOLDS)) == 0).alias("spare"),
    )


def _hash_features(words: Words) -> np.ndarray:
    """Return a matrix with one row of word hashes and one row of hashes per stem length."""
    stem_sizes = (np.minimum(words.sizes, size) for size in STEM_BYTES)
    stems = [
        hash_spans(words.data, words.starts, sizes) + n
        for n, sizes in enumerate(stem_sizes, 1)
    ]
    return np.stack([words.hashes(), *stems]).view(np.int64)


def _aggregate_feature_counts(examples: DataFrame) -> DataFrame:
    """Count feature occurrences by label and split, up to ``MAX_COUNT_PER_TEXT`` per text.

    Near-duplicates and boilerplate repeat a word in the same context, which adds no evidence.
    Each count is therefore capped at the number of distinct contexts, estimated from a bitmap
    by linear counting. The cap no longer applies once the bitmap is saturated.
    """
    schema = "feature long, " + ", ".join(
        f"{name} long, {name}_bits long" for name in _COUNT_COLUMNS
    )

    def capped_count(name: str) -> Column:
        n_contexts = -64 * log(1 - bit_count(bit_or(f"{name}_bits")) / 64)
        return least(F.sum(name), F.round(n_contexts).cast("long")).alias(name)

    counts = map_batches(examples, _count_features, schema)
    return counts.groupBy("feature").agg(*map(capped_count, _COUNT_COLUMNS))


def _count_features(batch: pa.RecordBatch) -> Columns:
    words = split_unicode_words(batch["text"])
    hashes = _hash_features(words)
    feature_idx, features = pd.factorize(hashes.ravel())
    is_toxic, is_holdout = columns_to_numpy(batch, "toxic", "spare")
    bin_offsets = (is_toxic + 2 * is_holdout) * len(features)
    text_idx = np.tile(words.owners(), len(hashes))
    pairs = np.sort(text_idx << 32 | feature_idx)
    pairs = pairs[
        pairs
        != np.pad(pairs, (MAX_COUNT_PER_TEXT, 0), constant_values=-1)[: len(pairs)]
    ]
    n_bins = len(_COUNT_COLUMNS) * len(features)
    counts = np.bincount(
        bin_offsets[pairs >> 32] + (pairs & 0xFFFFFFFF), minlength=n_bins
    )
    contexts = _hash_contexts(words, hashes[0])
    bitmaps = np.zeros(n_bins, np.int64)
    context_bits = 1 << (contexts >> 58).view(np.int64)
    np.bitwise_or.at(
        bitmaps, bin_offsets[text_idx] + feature_idx, np.tile(context_bits, len(hashes))
    )
    return {
        "feature": features,
        **dict(zip(_COUNT_COLUMNS, np.split(counts, len(_COUNT_COLUMNS)))),
        **{
            f"{name}_bits": part
            for name, part in zip(
                _COUNT_COLUMNS, np.split(bitmaps, len(_COUNT_COLUMNS))
            )
        },
    }


def _hash_contexts(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's context window, padding between texts so their order has no effect."""
    starts = np.arange(len(hashes)) + CONTEXT_WORDS * words.owners()
    padded = np.zeros(len(hashes) + CONTEXT_WORDS * len(words.bounds), np.uint64)
    padded[starts + CONTEXT_WORDS] = hashes.view(np.uint64)
    return hash_ngrams(padded, 2 * CONTEXT_WORDS + 1)[starts]


def _build_lexicon(counts: DataFrame) -> Lexicon:
    """Build a lexicon of features whose ``toxic`` and ``clean`` counts differ significantly."""
    n_toxic, n_clean, n_features = counts.agg(
        F.sum("toxic"), F.sum("clean"), count("*")
    ).first()
    if not n_toxic or not n_clean:
        return Lexicon(np.empty(0, np.int64), np.empty(0), -1.0)
    shares = {
        "toxic": n_toxic / (n_toxic + n_clean),
        "clean": n_clean / (n_toxic + n_clean),
    }
    total = col("toxic") + col("clean")
    # Each class's prior is proportional to its size, so log-odds are 0 without evidence.
    prior = PRIOR_COUNT + PRIOR_SHARE * total
    rates = {name: col(name) / share + prior for name, share in shares.items()}
    deviance = 2 * sum(
        when(col(name) > 0, col(name) * log(try_divide(name, total * share))).otherwise(
            0
        )
        for name, share in shares.items()
    )
    scored = counts.withColumns(
        {"log_odds": log(rates["toxic"] / rates["clean"]), "deviance": deviance}
    )
    is_informative = (col("deviance") >= math.log(n_features)) & (
        F.abs("log_odds") >= MIN_LOG_ODDS
    )
    selected = (
        scored.where(is_informative)
        .orderBy(desc("deviance"), "feature")
        .limit(MAX_FEATURES)
        .toArrow()
    )
    oov_toxic_share = 1 - selected["toxic"].to_numpy().sum() / (n_toxic + 1)
    oov_clean_share = 1 - selected["clean"].to_numpy().sum() / (n_clean + 1)
    # Karlin-Altschul statistics require a negative expected score for ordinary text.
    oov_log_odds = min(math.log(oov_toxic_share / oov_clean_share), -0.01)
    return Lexicon(
        selected["feature"].to_numpy(), selected["log_odds"].to_numpy(), oov_log_odds
    )


def _score_words(lexicon: Lexicon, words: Words) -> np.ndarray:
    """Score words by the mean log-odds of their known features, penalizing repeats in a text."""
    hashes = _hash_features(words)
    indices = (
        pd.Index(lexicon.features).get_indexer(hashes.ravel()).reshape(hashes.shape)
    )
    known_idx = np.flatnonzero(indices.max(0) >= 0)
    indices = indices[:, known_idx]
    log_odds = np.where(indices >= 0, lexicon.log_odds[indices], 0).sum(0) / (
        indices >= 0
    ).sum(0)
    occurrences = pd.DataFrame(
        {"text": words.owners()[known_idx], "word": hashes[0, known_idx]}
    )
    n_repeats = occurrences.groupby(["text", "word"], sort=False).cumcount().to_numpy()
    penalized = np.maximum(
        log_odds - REPEAT_PENALTY * np.log1p(n_repeats), lexicon.others
    )
    scores = np.full(hashes.shape[1], lexicon.others)
    scores[known_idx] = np.minimum(log_odds, penalized)
    return scores


def _score_segments(lexicon: Lexicon, words: Words) -> tuple[np.ndarray, ...]:
    """Return the text index, first and last word indices, and score of each segment.

    Segments that score below ``MIN_SEGMENT_SCORE`` are dropped.
    """
    scores = _score_words(lexicon, words)
    positive_cumsum = np.concatenate([[0.0], np.cumsum(np.maximum(scores, 0))])[
        words.bounds
    ]
    segments = []
    for text_idx in np.flatnonzero(
        np.diff(positive_cumsum) >= MIN_SEGMENT_SCORE / 2
    ).tolist():
        start, stop = words.bounds[text_idx : text_idx + 2].tolist()
        segments += [
            (text_idx, start + first, start + last, score)
            for first, last, score in find_maximal_segments(scores[start:stop])
            if score >= MIN_SEGMENT_SCORE
        ]
    columns = np.array(segments).reshape(-1, 4).T
    return *columns[:3].astype(np.int64), columns[3]


def _score_calibration_batch(lexicon: Lexicon, batch: pa.RecordBatch) -> Columns:
    words = split_unicode_words(batch["text"])
    text_idx, _, _, scores = _score_segments(lexicon, words)
    segments = build_list_array(text_idx, batch.num_rows, score=scores)
    return {
        "toxic": batch["toxic"],
        "n_words": np.diff(words.bounds),
        "segments": segments,
    }


def _calibrate(holdout: pa.Table) -> tuple[NullDistribution, CalibrationCurve]:
    """Fit the null distribution on clean examples, then the calibration curve on all examples."""
    is_toxic = holdout["toxic"].to_numpy()
    n_words = holdout["n_words"].to_numpy()
    segments = holdout["segments"].combine_chunks()
    text_idx = segments.value_parent_indices().to_numpy()
    scores = segments.flatten().field("score").to_numpy()
    # Add one pseudo-observation to shrink small samples toward the theoretical decay rate of 1.
    excess = np.append(np.sort(scores[~is_toxic[text_idx]]) - MIN_SEGMENT_SCORE, 1.0)
    decay = min(1 / excess.mean(), 2.0)
    rate = (
        len(excess)
        * math.exp(decay * MIN_SEGMENT_SCORE)
        / (n_words[~is_toxic].sum() + 1000)
    )
    tail = NullDistribution(rate, decay)

    surprise = np.bincount(
        text_idx, tail.surprise(scores, n_words[text_idx]), len(is_toxic)
    )
    no_passages = surprise == 0
    floor = (is_toxic[no_passages].sum() + 0.5) / (no_passages.sum() + 10)

    def log_posterior(curve: CalibrationCurve) -> float:
        p_toxic = curve.probability(surprise[~no_passages]).clip(1e-6, 1 - 1e-6)
        penalty = (curve.location - 2) ** 2 + math.log(curve.scale / 0.3) ** 2
        return (
            np.log(np.where(is_toxic[~no_passages], p_toxic, 1 - p_toxic)).sum()
            - penalty
        )

    locations = np.linspace(0.5, 5, 46)
    scales = np.geomspace(0.05, 1, 14)
    return tail, max(
        (CalibrationCurve(floor, loc, scale) for loc in locations for scale in scales),
        key=log_posterior,
    )


def _toxicity_column(docs: DataFrame, model: ToxicityModel) -> Column:
    limit_batch_size(docs.sparkSession)

    @arrow_udf(f"score double, passages {_PASSAGES_SCHEMA}")
    def score_texts(texts: pa.Array) -> pa.Array:
        words = split_unicode_words(texts)
        text_idx, first, last, scores = _score_segments(model.lexicon, words)
        surprise = model.tail.surprise(scores, np.diff(words.bounds)[text_idx])
        doc_scores = model.curve.probability(
            np.bincount(text_idx, surprise, len(texts))
        )
        is_significant = surprise > 0
        start, end = words.char_spans(first[is_significant], last[is_significant])
        p_values = -np.expm1(-np.exp(-surprise[is_significant]))
        fields = {
            "start": start,
            "end": end,
            "score": scores[is_significant],
            "p_value": p_values,
        }
        passages = build_list_array(text_idx[is_significant], len(texts), **fields)
        return pa.StructArray.from_arrays([doc_scores, passages], ["score", "passages"])

    return score_texts(make_valid_utf8("text"))
