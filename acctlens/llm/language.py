"""Identify languages from averaged embeddings of hashed subwords (Joulin et al., 2017)."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.llm.columns import column
from acctlens.llm.ragged import Ragged
from acctlens.llm.sampling import collect_texts, sample_balanced
from acctlens.llm.words import hash_to_bucket, extend_hash, is_letter, split_words
from acctlens.llm.workers import blocks, apply_block_udf, sanitize_text, with_computed

UNDETERMINED = "und"

_SCHEMA = "lang_pred string, score double, rejected boolean"
_BUCKET_BITS = 17
_MAX_SUBWORD_LENGTH = 4
_LEARNING_RATE = 0.2
_HOLDOUT_INTERVAL = 5
# Full texts are too easy to classify, so calibrating confidence requires short excerpts.
_EXCERPT_WORDS = (1, 3, 10)
_SUBWORDS_PER_STEP = 64
_TEXTS_PER_STEP = 8


def _hash_subwords(words: list[str]) -> Ragged:
    """Hash each word's character 1- to 4-grams to buckets, counting word boundaries as characters."""
    chars = Ragged.code_points([f" {word.lower()} " for word in words])
    is_alpha = is_letter(chars.values)
    symbols = np.where(is_alpha, chars.values, ord(" ")).astype(np.uint64)
    buckets = np.full((len(symbols), _MAX_SUBWORD_LENGTH), -1, np.int32)
    hashes, is_valid = np.uint64(0), is_alpha
    for offset in range(_MAX_SUBWORD_LENGTH):
        hashes = extend_hash(hashes, np.roll(symbols, -offset))
        np.copyto(
            buckets[:, offset], hash_to_bucket(hashes, _BUCKET_BITS), "unsafe", is_valid
        )
        is_inner = np.roll(is_alpha, -max(offset, 1))
        is_valid = is_valid & is_inner if offset else is_valid | is_inner
    return Ragged(buckets.ravel(), chars.offsets * _MAX_SUBWORD_LENGTH).where(
        buckets.ravel() >= 0
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier over hashed subword embeddings.

    ``embeddings`` has one row per dimension, and ``seen`` marks the buckets observed in training.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    min_score: float = 0.0
    min_familiarity: float = 0.0

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, fraction of known subwords, and whether it has any subwords."""
        words, word_ids = split_words(texts)
        subwords = _hash_subwords(words)
        buckets = subwords.values.astype(np.intp)
        occurrences = word_ids.values.astype(np.intp)
        counts = word_ids.sums(subwords.lengths.take(occurrences))
        totals = [
            word_ids.sums(
                subwords.sums(row.take(buckets), np.float32).take(occurrences), float
            )
            for row in (*self.embeddings, self.seen)
        ]
        means = np.array(totals) / np.maximum(counts, 1)
        return means[:-1].T @ self.weights, means[-1], counts > 0

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        logits, coverage, has_letters = self.measure(texts)
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts)), ~has_letters
        scores = np.where(has_letters, _softmax(logits).max(axis=1), 0)
        labels = np.where(
            has_letters, np.array(self.languages)[logits.argmax(axis=1)], UNDETERMINED
        )
        is_low_confidence = (scores < self.min_score) | (
            coverage < self.min_familiarity
        )
        return labels, scores, is_low_confidence | ~has_letters


def _iter_subword_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct buckets and their cumulative subword counts."""
    for block in blocks(texts):
        words, word_ids = split_words(texts[block])
        subwords = _hash_subwords(words).to_lists()
        for ids in word_ids:
            buckets, counts = np.unique(
                subwords.take(ids).flatten().to_numpy(), return_counts=True
            )
            yield buckets, counts.cumsum(dtype=np.int32)


def _run_sgd(
    bags: list[tuple],
    targets: np.ndarray,
    dimensions: int,
    steps: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and weights with mini-batch SGD, resampling subwords at each step.

    AdaGrad step sizes speed up learning for rare, informative subwords and prevent divergence.
    """

    def sample_subwords(buckets: np.ndarray, cum_counts: np.ndarray) -> np.ndarray:
        ranks = rng.integers(
            cum_counts[-1], size=_SUBWORDS_PER_STEP, dtype=cum_counts.dtype
        )
        return buckets[np.searchsorted(cum_counts, ranks, "right")]

    embeddings = np.zeros((2**_BUCKET_BITS, dimensions), np.float32)
    weights = rng.normal(size=(dimensions, targets.max() + 1))
    embedding_sq_grads = np.full(len(embeddings), 1e-6)
    weight_sq_grads = 1e-6
    for _ in range(steps):
        batch_idx = rng.integers(len(bags), size=_TEXTS_PER_STEP)
        sampled = np.array([sample_subwords(*bags[i]) for i in batch_idx])
        hidden = embeddings[sampled].mean(axis=1)
        errors = _softmax(hidden @ weights)
        errors[np.arange(_TEXTS_PER_STEP), targets[batch_idx]] -= 1

        grads = (errors @ weights.T / _SUBWORDS_PER_STEP)[:, None]
        np.add.at(embedding_sq_grads, sampled, (grads**2).mean(axis=2))
        rates = _LEARNING_RATE / np.sqrt(embedding_sq_grads[sampled])
        np.subtract.at(
            embeddings, sampled, (rates[:, :, None] * grads).astype(np.float32)
        )
        weight_grads = hidden.T @ errors
        weight_sq_grads += (weight_grads**2).mean()
        weights -= _LEARNING_RATE / np.sqrt(weight_sq_grads) * weight_grads
    return embeddings, weights


def _calibrate(
    model: LanguageModel,
    texts: list[str],
    targets: np.ndarray,
    rng: np.random.Generator,
) -> LanguageModel:
    """Fit temperature scaling on holdout texts and excerpts, and set the minimum subword coverage."""
    samples = list(texts)
    for size in _EXCERPT_WORDS:
        for words in map(str.split, texts):
            start = rng.integers(max(len(words) - size, 0) + 1)
            samples.append(" ".join(words[start : start + size]))
    samples = pa.array(samples)
    block_outputs = zip(*(model.measure(samples[block]) for block in blocks(samples)))
    logits, coverage, has_letters = map(np.concatenate, block_outputs)
    target_probs = np.eye(len(model.languages))[np.resize(targets, len(samples))]
    # Smooth the labels, as in Platt scaling, to keep the scale finite.
    target_probs = (target_probs * len(samples) + 1) / (
        len(samples) + len(model.languages)
    )

    def loss(scale: float) -> float:
        return -(target_probs * np.log(_softmax(scale * logits) + 1e-12))[
            has_letters
        ].sum()

    scale = min(np.geomspace(1 / 8, 8, 49), key=loss)
    baseline_coverage = np.quantile(coverage[: len(texts)], 0.01)
    return replace(
        model, weights=model.weights * scale, min_familiarity=baseline_coverage / 2
    )


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    min_score: float = 0.4,
    max_rows: int = 4_000,
    max_bytes: int = 16 * 2**20,
    dimensions: int = 16,
    steps: int = 3_000,
) -> LanguageModel:
    """Fit on a language-balanced sample of full texts, capped at ``max_rows`` and ``max_bytes``.

    One fifth of the sample is held out for calibration. The model rejects texts whose calibrated
    probability is below ``min_score``; the default accepts an even mix of two known languages. It
    also rejects texts whose known-subword coverage is under half the holdout baseline, such as text
    in an unseen script. Rows with no label or no letters are ignored, and duplicates count once.
    If no usable rows remain, the model has no languages.
    """
    labelled_df = docs.select(
        sanitize_text(text_col).alias("text"),
        column(lang_col).cast("string").alias("label"),
    )
    texts, labels = collect_texts(
        sample_balanced(labelled_df, F.col("text"), max_rows), max_bytes
    )
    bags = list(_iter_subword_bags(texts))
    valid_idx = np.flatnonzero([len(buckets) for buckets, _ in bags])
    languages, targets = np.unique(
        np.array(labels, str)[valid_idx], return_inverse=True
    )
    seen = np.zeros(2**_BUCKET_BITS, np.float32)
    if not len(languages):
        return LanguageModel(
            (), np.zeros((0, len(seen)), np.float32), np.zeros((0, 0)), seen
        )

    is_holdout = np.zeros(len(valid_idx), bool)
    for target in range(len(languages)):
        class_idx = np.flatnonzero(targets == target)
        is_holdout[class_idx[_HOLDOUT_INTERVAL - 1 :: _HOLDOUT_INTERVAL]] = True
    train_bags = [bags[i] for i in valid_idx[~is_holdout]]
    rng = np.random.default_rng(0)
    embeddings, weights = _run_sgd(
        train_bags, targets[~is_holdout], dimensions, steps, rng
    )
    for buckets, _ in train_bags:
        seen[buckets] = 1
    # The softmax layer's rank is at most the number of languages, so drop the unused dimensions.
    basis, weights = np.linalg.qr(weights)
    embeddings = (basis.T @ embeddings.T).astype(np.float32)
    model = LanguageModel(
        tuple(languages.tolist()), embeddings, weights, seen, min_score
    )
    if not is_holdout.any():
        return model
    return _calibrate(
        model, texts.take(valid_idx[is_holdout]).to_pylist(), targets[is_holdout], rng
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred``, its probability ``score``, and the ``rejected`` flag.

    Predictions use the full text and no other columns. Null texts and texts without letters are
    ``und``, score 0 and are rejected. A model with no languages labels every text ``und``, but
    rejects only those cases. All rows, including duplicates, and all other columns are preserved.
    """
    return with_computed(docs, sanitize_text(text_col), model.predict, _SCHEMA)


def drop_rejected(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``identify_language`` does not reject, with all columns unchanged."""
    return docs.where(
        ~apply_block_udf(docs, sanitize_text(text_col), model.predict, _SCHEMA)[
            "rejected"
        ]
    )
