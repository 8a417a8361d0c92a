"""Language identification with support for multilingual documents.

Each text is split into short spans, which are assumed to be monolingual and scored by their
character n-grams. Expectation-maximisation estimates the language proportions across the spans,
and a penalised likelihood selects the number of languages (following Lui, Lau and Baldwin,
2014).
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, struct

from tremorline.llm.batches import (
    list_array,
    lengths_to_offsets,
    positions_in_runs,
    text_slices,
)
from tremorline.llm.frames import annotate, limit_arrow_batch_size, share
from tremorline.session import materialize, release

UNDETERMINED = "und"
MIN_SCORE = 0.5

# The model is broadcast; at 4 bytes per feature, these limits cap it at 128 MB.
MAX_LANGUAGES = 256
_FEATURE_BITS = 17
_FEATURES = 2**_FEATURE_BITS

_LONGEST_NGRAM = 4
_SPAN_CHARS = 48
_POOLED_SHARE = 0.05
_TOLERANCE = 1e-3
_SLICE_BYTES = 2**18
_SPACE = ord(" ")

_SHARE = pa.struct({"lang": pa.string(), "share": pa.float64()})
_PREDICTION = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "languages": pa.list_(_SHARE)}
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios of hashed n-grams in each language against all languages pooled.

    `letters` are the lowercase code points that occur in any of the languages.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    letters: np.ndarray


def train_model(labelled_df: DataFrame) -> LanguageModel:
    """Train a model by counting the n-grams of each full `text` per `lang`.

    Rows with a null language or no letters are ignored; duplicate rows each count.
    """
    limit_arrow_batch_size(labelled_df.sparkSession)
    examples_df = labelled_df.select("text", col("lang").cast("string")).dropna()
    counts_df = materialize(
        examples_df.mapInArrow(_count_ngrams, "lang string, feature long, count long")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
    )
    ngrams_df = counts_df.filter(col("lang").isNotNull())
    languages_df = ngrams_df.select("lang").distinct().limit(MAX_LANGUAGES + 1)
    languages = sorted(lang for (lang,) in languages_df.collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    lang_index = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    sparse_counts = ngrams_df.select(
        lang_index.cast("short"), col("feature").cast("int"), "count"
    ).toArrow()
    letters = counts_df.filter(col("lang").isNull()).toArrow()["feature"].to_numpy()
    release(counts_df)

    rows, features, values = (column.to_numpy() for column in sparse_counts.columns)
    frequencies = np.zeros((len(languages), _FEATURES + 1))
    frequencies[rows, features] = values
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    pooled = frequencies.sum(axis=0) / max(1, len(languages))
    ratios = np.divide(
        frequencies, pooled, out=np.ones_like(frequencies), where=pooled > 0
    )
    weights = np.log((1 - _POOLED_SHARE) * ratios + _POOLED_SHARE)
    return LanguageModel(tuple(languages), weights.astype(np.float32), np.sort(letters))


def identify_languages(
    documents_df: DataFrame, model: LanguageModel, penalty: float = 3.0
) -> DataFrame:
    """Add `languages` (with their shares), `lang_pred` and `score` based on each full `text`.

    Each additional language must raise the log likelihood by `penalty` times the log of the text
    length. `lang_pred` is the language with the largest share, with ties broken by name, and
    `score` is the expected fraction of the text in that language, from 0 to 1. Letters unseen in
    training lower the score but do not affect the shares. An unseen language in a known script
    is classified as the closest known language.

    The result is 'und' with score 0 if the text is null or has no letters, or if the model has
    no languages. Each row is classified by its text alone. Existing columns with the output
    names are overwritten; all others are preserved. Empty input gives empty output.
    """
    broadcast_model = share(documents_df.sparkSession, model)

    def predict(texts: pa.Array) -> pa.Array:
        alphabet = _Alphabet(broadcast_model.value.letters)
        is_valid = pc.and_(_has_letter(texts), bool(broadcast_model.value.languages))
        valid_texts = texts.filter(is_valid)
        predictions = [pa.array([(UNDETERMINED, 0.0, [])], _PREDICTION)]
        for chunk in text_slices(valid_texts, _SLICE_BYTES):
            predictions.append(
                _predict_languages(
                    alphabet, valid_texts[chunk], broadcast_model.value, penalty
                )
            )
        valid_mask = is_valid.to_numpy(zero_copy_only=False)
        return pa.concat_arrays(predictions).take(np.cumsum(valid_mask) * valid_mask)

    return annotate(documents_df, col("text"), predict, _PREDICTION)


def filter_by_language_score(
    documents_df: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return documents, unchanged, whose main language is known and scores at least `min_score`."""
    scored_df = identify_languages(
        documents_df.select("text", struct("*").alias("row")), model
    )
    is_accepted = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return scored_df.filter(is_accepted).select("row.*")


def fit_proportions(
    likelihoods: np.ndarray, span_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each text's shares of its `allowed` languages by EM; return shares and log likelihoods.

    `likelihoods` has a row per span and a column per language; text i has `span_counts[i]` rows.
    """
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    active = np.arange(len(span_counts))
    active_likelihoods = likelihoods
    while len(active):
        updated = _mean_responsibilities(
            active_likelihoods, span_counts[active], shares[active]
        )
        not_converged = np.abs(updated - shares[active]).max(axis=1) > _TOLERANCE
        shares[active] = updated
        active, active_likelihoods = (
            active[not_converged],
            active_likelihoods[np.repeat(not_converged, span_counts[active])],
        )
    mixture_likelihoods = np.einsum(
        "ij,ij->i", likelihoods, np.repeat(shares, span_counts, axis=0)
    )
    return shares, np.add.reduceat(
        np.log(mixture_likelihoods), lengths_to_offsets(span_counts)[:-1]
    )


def select_languages(
    likelihoods: np.ndarray, span_counts: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return each text's shares for the language set with the best penalised likelihood.

    Languages are added in descending order of their unrestricted shares. The unrestricted fit
    also gives an upper bound on the likelihood, so most texts stop early after one language.
    """
    all_allowed = np.ones((len(span_counts), likelihoods.shape[1]), bool)
    shares, upper_bound = fit_proportions(likelihoods, span_counts, all_allowed)
    ranks = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best_scores = np.full(len(span_counts), -np.inf)
    for num_extra in range(likelihoods.shape[1]):
        can_improve = upper_bound - num_extra * penalties > best_scores
        if not can_improve.any():
            break
        active_likelihoods = likelihoods[np.repeat(can_improve, span_counts)]
        active = np.flatnonzero(can_improve)
        fitted_shares, log_likelihoods = fit_proportions(
            active_likelihoods, span_counts[active], ranks[active] <= num_extra
        )
        penalised = log_likelihoods - num_extra * penalties[active]
        improved = penalised > best_scores[active]
        shares[active[improved]], best_scores[active[improved]] = (
            fitted_shares[improved],
            penalised[improved],
        )
    return shares


class _Alphabet:
    """Extracts hashed n-grams of lowercase letters, with a single space between words.

    If `known_letters` is given, all other letters are treated as spaces.
    """

    def __init__(self, known_letters: np.ndarray | None = None) -> None:
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)
        self._foreign = np.full(sys.maxunicode + 1, known_letters is not None)
        if known_letters is not None:
            self._foreign[known_letters] = self._foreign[_SPACE] = False

    def letters_met(self) -> np.ndarray:
        return np.unique(self._folded[self._folded > _SPACE]).astype(np.int64)

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the features ending at each position (one row per n) and the positions per text.

        The third array holds the fraction of each text's letters that are known.
        """
        padded = [f"{' ' * _LONGEST_NGRAM}{text} " for text in texts.to_pylist()]
        starts = lengths_to_offsets([len(text) for text in padded])[:-1]
        count_per_text = partial(np.add.reduceat, indices=starts, dtype=np.int64)
        letters = self._fold(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        )
        is_unknown = self._foreign.take(letters)
        known_share = 1 - count_per_text(is_unknown) / count_per_text(letters != _SPACE)
        letters[is_unknown] = _SPACE
        keep_mask = (letters != _SPACE) | (np.roll(letters, 1) != _SPACE)
        ngram_offsets = np.arange(_LONGEST_NGRAM)
        keep_mask[starts[:, None] + ngram_offsets] = True
        letters = letters[keep_mask]
        lengths = count_per_text(keep_mask)

        features = np.empty((_LONGEST_NGRAM, len(letters)), np.intp)
        rolling_hash = np.zeros_like(letters)
        for offset in ngram_offsets:
            rolling_hash = (rolling_hash + np.roll(letters, offset)) * np.uint32(
                0x9E3779B1
            )
            features[offset] = rolling_hash >> (32 - _FEATURE_BITS)
        # N-grams in the padding overlap the previous text, so map them to the zero-weight feature.
        features[:, lengths_to_offsets(lengths)[:-1, None] + ngram_offsets] = _FEATURES
        return features, lengths, known_share

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(code_points[self._folded.take(code_points) == 0]):
            is_word_char = unicodedata.category(chr(code_point))[0] in "LM"
            self._folded[code_point] = (
                ord(chr(code_point).lower()[0]) if is_word_char else _SPACE
            )
        return self._folded.take(code_points)


def _has_letter(texts: pa.Array) -> pa.Array:
    return pa.array(
        [any(map(str.isalpha, text.as_py() or "")) for text in texts], pa.bool_()
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram counts by language, then its letters with a null `lang`."""
    alphabet = _Alphabet()
    counts = defaultdict(lambda: np.zeros(_FEATURES, np.int64))
    for batch in batches:
        is_valid = _has_letter(batch["text"])
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(
                pc.and_(is_valid, pc.equal(batch["lang"], lang))
            )
            for chunk in text_slices(texts, _SLICE_BYTES):
                features, *_ = alphabet.ngrams(texts[chunk])
                counts[lang] += np.bincount(features.ravel())[:_FEATURES]
    for lang, lang_counts in counts.items():
        seen = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            {"lang": [lang] * len(seen), "feature": seen, "count": lang_counts[seen]}
        )
    letters = alphabet.letters_met()
    null_langs = pa.nulls(len(letters), pa.string())
    yield pa.record_batch(
        {"lang": null_langs, "feature": letters, "count": np.ones_like(letters)}
    )


def _mean_responsibilities(
    likelihoods: np.ndarray, span_counts: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Run one EM step: compute each span's posterior over the languages and average per text."""
    joint = likelihoods * np.repeat(shares, span_counts, axis=0)
    joint /= joint.sum(axis=1, keepdims=True)
    return (
        np.add.reduceat(joint, lengths_to_offsets(span_counts)[:-1])
        / span_counts[:, None]
    )


def _predict_languages(
    alphabet: _Alphabet, texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.Array:
    features, lengths, known_share = alphabet.ngrams(texts)
    span_counts = np.maximum(1, lengths // _SPAN_CHARS)
    starts = np.repeat(
        lengths_to_offsets(lengths)[:-1], span_counts
    ) + _SPAN_CHARS * positions_in_runs(span_counts)
    span_scores = [
        np.add.reduceat(row.take(features).sum(axis=0), starts) for row in model.weights
    ]
    # N-grams ending at the same position are highly correlated, so they count as one observation.
    log_likelihoods = np.stack(span_scores, axis=1).astype(np.float64) / _LONGEST_NGRAM
    likelihoods = np.exp(
        np.maximum(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True), -500)
    )

    shares = select_languages(likelihoods, span_counts, penalty * np.log(lengths))
    # Smooth with a uniform pseudocount of one span to avoid overconfidence on very short texts.
    prior = shares * span_counts[:, None] + 1 / len(model.languages)
    confidence = _mean_responsibilities(likelihoods, span_counts, prior)
    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, order, axis=1)
    names = pa.array(model.languages)
    is_present = shares > 0
    language_shares = pa.StructArray.from_arrays(
        [names.take(order[is_present]), shares[is_present]], type=_SHARE
    )
    scores = known_share * confidence[np.arange(len(span_counts)), order[:, 0]].clip(
        0, 1
    )
    columns = [
        names.take(order[:, 0]),
        scores,
        list_array(language_shares, is_present.sum(axis=1)),
    ]
    return pa.StructArray.from_arrays(columns, type=_PREDICTION)
