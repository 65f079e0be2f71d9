"""Language identification for mixed-language text.

Each word's script determines its candidate languages. Candidates are scored with character n-grams,
and Viterbi decoding with a language-switch penalty segments the text into spans.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, lit, make_valid_utf8

from sanmetrics.llm.batches import (
    Columns,
    build_list_array,
    map_batches,
    map_partitions,
)
from sanmetrics.llm.texts import (
    SPACE_BYTE,
    Words,
    gather,
    hash_ngrams,
    run_start_mask,
    split_unicode_words,
)

UNDETERMINED = "und"
GRAM_SIZES = (1, 2, 3, 4)
N_FEATURES = 1 << 18
SMOOTHING = 10_000.0
MIN_SCRIPT_SHARE = 0.01
MIN_WORD_SCORE = -6.0
WRONG_SCRIPT_SCORE = -1000.0

# Unicode ranges for each script. Letters outside these ranges map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
OTHER_SCRIPT = len(SCRIPT_RANGES)
NO_LETTER = -1

# Length of a language's count vector: hashed feature counts, then word counts per script.
_N_COUNTS = N_FEATURES + OTHER_SCRIPT + 1


class LanguageModel(NamedTuple):
    """Feature log-probabilities and script masks per language, most frequent language first."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


def train_language_model(docs: DataFrame, max_languages: int = 128) -> LanguageModel:
    """Train a model from the feature counts of documents with a non-null ``lang``.

    The model takes 1 MB per label regardless of corpus size and is sent to every task, so more than
    ``max_languages`` labels raise ``ValueError``. With no labelled rows, the model is empty.
    """
    labelled = docs.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    )
    labelled = labelled.dropna()
    language_counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = [row.lang for row in language_counts.take(max_languages + 1)]
    if len(languages) > max_languages:
        raise ValueError(
            f"lang has over {max_languages} values; raise max_languages to learn all"
        )
    label = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    examples = labelled.select(label.alias("label"), "text").where("label >= 0")
    partial_counts = map_partitions(
        examples, _count_features, "label int, feature int, n long"
    )
    totals = (
        partial_counts.groupBy("label", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((len(languages), _N_COUNTS), np.float32)
    counts[totals["label"].to_numpy(), totals["feature"].to_numpy()] = totals[
        "n"
    ].to_numpy()

    feature_counts = counts[:, :N_FEATURES]
    script_counts = counts[:, N_FEATURES:]
    pooled = feature_counts.sum(0) + 1
    smoothed = feature_counts + SMOOTHING * pooled / pooled.sum()
    weights = np.log(smoothed / smoothed.sum(1, keepdims=True))
    return LanguageModel(
        languages,
        weights,
        script_counts > MIN_SCRIPT_SHARE * script_counts.sum(1)[:, None],
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 14.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and language ``spans`` for each row.

    ``lang_pred`` is the language whose spans cover the most text; ties go to the more frequent
    language. ``score`` is that coverage fraction, weighted by each span's confidence. Spans are
    zero-based, end-exclusive code point ranges. The result is ``und`` with score 0 if the text is
    null or has no letters, or if the model is empty. Duplicate rows and null ids are preserved.
    """
    schema = (
        "doc_id long, lang_pred string, score double,"
        " spans array<struct<start long, end long, lang string>>"
    )
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    if not model.languages:
        model = LanguageModel(
            [UNDETERMINED], np.zeros((1, N_FEATURES)), np.ones((1, 0), bool)
        )
        texts = texts.withColumn("text", lit(""))
    return map_batches(texts, partial(_identify_batch, model, switch_penalty), schema)


class _Vocabulary:
    """The distinct words of a batch. ``entry`` maps each token to its vocabulary index."""

    def __init__(self, words: Words):
        self.entry, self._hashes = pd.factorize(words.hashes())
        self.size = len(self._hashes)
        token_idx = np.empty(self.size, np.int64)
        token_idx[self.entry] = np.arange(len(self.entry))
        vocab_bytes = gather(
            words.data, words.starts[token_idx], words.sizes[token_idx] + 1
        )
        vocab_text = " " + vocab_bytes.tobytes().decode()
        self._points = np.frombuffer(vocab_text.encode("utf-32-le"), np.uint32)
        self._word_at = np.cumsum(self._points == SPACE_BYTE) - 1

    def scripts(self) -> np.ndarray:
        """Return the script of each word's first letter."""
        inverse, unique_points = pd.factorize(self._points)
        char_scripts = np.array(
            [_script_of(code_point) for code_point in unique_points.tolist()]
        )[inverse]
        letter_idx = np.flatnonzero(char_scripts != NO_LETTER)
        first_letter_idx = letter_idx[run_start_mask(self._word_at[letter_idx])]
        scripts = np.full(self.size, NO_LETTER)
        scripts[self._word_at[first_letter_idx]] = char_scripts[first_letter_idx]
        return scripts

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel word and feature indices for each word and its space-padded n-grams."""
        word_ids = [np.arange(self.size)]
        hashes = [self._hashes]
        for size in GRAM_SIZES:
            ngrams = hash_ngrams(self._points, size)
            ngram_word_ids = self._word_at[: len(ngrams)]
            if size == 1:
                within_word = self._points != SPACE_BYTE
            else:
                within_word = (
                    ngram_word_ids == self._word_at[size - 2 : size - 2 + len(ngrams)]
                )
            word_ids.append(ngram_word_ids[within_word])
            hashes.append(ngrams[within_word])
        features = np.concatenate(hashes) & np.uint64(N_FEATURES - 1)
        return np.concatenate(word_ids), features.view(np.int64)


def _script_of(code_point: int) -> int:
    if not chr(code_point).isalpha():
        return NO_LETTER
    for script, ranges in enumerate(SCRIPT_RANGES.values()):
        if any(low <= code_point <= high for low, high in ranges):
            return script
    return OTHER_SCRIPT


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = defaultdict(partial(np.zeros, _N_COUNTS))
    for batch in batches:
        labels = batch["label"].to_numpy()
        for label in np.unique(labels):
            vocabulary = _Vocabulary(
                split_unicode_words(batch["text"].filter(labels == label))
            )
            scripts = vocabulary.scripts()
            word_counts = np.bincount(vocabulary.entry) * (scripts != NO_LETTER)
            word_ids, features = vocabulary.features()
            counts[label] += np.bincount(features, word_counts[word_ids], _N_COUNTS)
            counts[label] += np.bincount(N_FEATURES + scripts, word_counts, _N_COUNTS)
    for label, label_counts in counts.items():
        nonzero_idx = np.flatnonzero(label_counts)
        yield {
            "label": np.full(len(nonzero_idx), label),
            "feature": nonzero_idx,
            "n": label_counts[nonzero_idx],
        }


def _score_words(
    model: LanguageModel, vocabulary: _Vocabulary, scripts: np.ndarray
) -> np.ndarray:
    """Return word-by-language log scores, relative to each word's best candidate language."""
    word_ids, features = vocabulary.features()
    log_likelihoods = [
        np.bincount(word_ids, row[features], vocabulary.size) for row in model.weights
    ]
    # N-grams of different sizes overlap, so average over sizes to avoid overcounting evidence.
    scores = np.stack(log_likelihoods, 1).astype(np.float32) / len(GRAM_SIZES)
    candidates = model.scripts.T[scripts]
    is_unknown_script = ~candidates.any(1)
    candidates[is_unknown_script], scores[is_unknown_script] = True, 0
    scores -= np.where(candidates, scores, -np.inf).max(1, keepdims=True)
    return np.where(candidates, np.maximum(scores, MIN_WORD_SCORE), WRONG_SCRIPT_SCORE)


def viterbi_decode(
    scores: np.ndarray, word_ids: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each token's language on the highest-scoring path, vectorised across texts."""
    lengths = np.diff(bounds)
    longest_first = np.argsort(-lengths, kind="stable")
    offsets = bounds[longest_first]
    lengths = lengths[longest_first]
    path_scores = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    span_starts = np.zeros(path_scores.shape, np.int64)
    best_lang, best_start = np.empty((2, len(word_ids)), np.int64)
    rows = np.arange(len(lengths))
    for step, n_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
    ):
        pos = offsets[:n_active] + step
        active_scores = path_scores[:n_active]
        active_starts = span_starts[:n_active]
        active_starts[active_scores < -penalty] = step
        np.maximum(active_scores, -penalty, out=active_scores)
        active_scores += scores.take(word_ids[pos], 0)
        best_idx = rows[:n_active], active_scores.argmax(1)
        best_lang[pos], best_start[pos] = best_idx[1], active_starts[best_idx]
        active_scores -= active_scores[best_idx][:, None]

    is_span_end = np.zeros(len(word_ids), bool)
    while (remaining := lengths > 0).any():
        offsets = offsets[remaining]
        lengths = lengths[remaining]
        is_span_end[offsets + lengths - 1] = True
        lengths = best_start[offsets + lengths - 1]
    span_ends = np.flatnonzero(is_span_end)
    return np.repeat(best_lang[span_ends], np.diff(span_ends, prepend=-1))


def _identify_batch(
    model: LanguageModel, penalty: float, batch: pa.RecordBatch
) -> Columns:
    words = split_unicode_words(batch["text"])
    vocabulary = _Vocabulary(words)
    scripts = vocabulary.scripts()
    scores = _score_words(model, vocabulary, scripts)
    alpha_idx = np.flatnonzero(scripts[vocabulary.entry] != NO_LETTER)
    word_ids = vocabulary.entry[alpha_idx]
    doc_idx = words.owners()[alpha_idx]
    lang_ids = viterbi_decode(
        scores, word_ids, np.searchsorted(alpha_idx, words.bounds), penalty
    )

    span_starts = np.flatnonzero(run_start_mask(doc_idx) | run_start_mask(lang_ids))
    doc_idx = doc_idx[span_starts]
    lang_ids = lang_ids[span_starts]
    start, end = words.char_spans(
        alpha_idx[span_starts], alpha_idx[np.append(span_starts, len(word_ids))[1:] - 1]
    )
    span_scores = np.stack(
        [np.add.reduceat(row[word_ids], span_starts, dtype=float) for row in scores.T],
        1,
    )
    likelihoods = np.exp(span_scores - span_scores.max(1, keepdims=True))
    confidence = likelihoods[np.arange(len(span_starts)), lang_ids] / likelihoods.sum(1)

    coverage, weighted_coverage = np.zeros((2, batch.num_rows, len(model.languages)))
    np.add.at(coverage, (doc_idx, lang_ids), end - start)
    np.add.at(weighted_coverage, (doc_idx, lang_ids), (end - start) * confidence)
    best_lang = coverage.argmax(1)
    total_chars = coverage.sum(1)
    labels = pa.array([*model.languages, UNDETERMINED])
    return {
        "doc_id": batch["doc_id"],
        "lang_pred": labels.take(
            np.where(total_chars > 0, best_lang, len(model.languages))
        ),
        "score": weighted_coverage[np.arange(batch.num_rows), best_lang]
        / np.maximum(total_chars, 1),
        "spans": build_list_array(
            doc_idx, batch.num_rows, start=start, end=end, lang=labels.take(lang_ids)
        ),
    }
