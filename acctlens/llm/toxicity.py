"""Toxicity scoring on deobfuscated text, using a lexicon learned from labelled documents.

Labels apply to whole documents, not words. For each word stem, a Bayes factor estimates whether it
is offensive or appears in toxic documents by chance. Evidence is summed over a sliding window, and
the highest-scoring window sets the score, so text length neither dilutes nor inflates it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.llm.columns import column
from acctlens.llm.deobfuscation import (
    CharacterModel,
    DistributedCharacterModel,
    fit_character_model,
    restore_blocks,
    apply_character_model,
)
from acctlens.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from acctlens.llm.sampling import collect_texts, sample_balanced
from acctlens.llm.words import extend_hash
from acctlens.llm.workers import apply_block_udf, sanitize_text
from acctlens.plans.skew import lookup_join

_SCHEMA = "score double"
_SHORTEST_STEM, _LONGEST_STEM = 4, 12
# Code point ranges of scripts written without spaces between words. Their words are short.
_UNSPACED_SCRIPTS = (
    *(0x0E00, 0x10A0),  # Thai, Lao, Tibetan and Myanmar
    *(0x1780, 0x1800),  # Khmer
    *(0x1950, 0x1B80),  # Tai scripts, Buginese and Balinese
    *(0x3000, 0xA4D0),  # Kana, Han and Yi
    *(0xA980, 0xAAE0),  # Javanese to Tai Viet
    *(0xF900, 0xFB00),  # Variants of Han
    *(0x20000, 0x40000),  # Rare Han
)
_MAX_UNSPACED_STEM_LENGTH = 4
# Assumed word lengths when measuring a window over a multi-word run of letters.
_LETTERS_PER_WORD = 6
_UNSPACED_LETTERS_PER_WORD = 2
# Prior odds that a stem is offensive, and the assumed lift of such a stem in toxic texts.
_PRIOR_ODDS, _OFFENSIVE_LIFT = 1e-3, 100
# Lift in toxic texts at which a single occurrence of a stem gives even odds.
_EVEN_ODDS_LIFT = 20
_MIN_PROBABILITY = 0.01
_PASSAGE_WORDS = 300
# Evidence that maps to a score of 0.5, equal to one word that is offensive with probability 0.7.
_EVEN_ODDS_EVIDENCE = 1.2


def _is_unspaced(code_points: np.ndarray) -> np.ndarray:
    return np.searchsorted(_UNSPACED_SCRIPTS, code_points, "right") % 2 == 1


def _find_word_starts(runs: Ragged) -> Ragged:
    """Return candidate word starts per letter run: every position if it may have multiple words."""
    letter_counts = runs.lengths - 1
    is_multiword = (letter_counts > _LONGEST_STEM) | runs.reduce(
        np.logical_or, _is_unspaced(runs.values)
    )
    counts = np.where(is_multiword, letter_counts, 1)
    return Ragged(concat_ranges(runs.offsets[:-1], counts), lengths_to_offsets(counts))


def _hash_stems(
    runs: Ragged, starts: Ragged
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each stem length, the indices of ``starts`` with such a stem, and the stem hashes.

    A stem that includes the boundary marker ends a word, so even a short whole word is a stem.
    """
    positions, run_ids = starts.values, starts.owners
    remaining = runs.offsets[run_ids + 1] - positions
    run_lengths = runs.lengths[run_ids]
    unspaced = _is_unspaced(runs.values[positions])
    min_lengths = np.where(unspaced, 1, np.minimum(run_lengths, _SHORTEST_STEM))
    max_lengths = np.minimum(
        remaining, np.where(unspaced, _MAX_UNSPACED_STEM_LENGTH, _LONGEST_STEM)
    )
    indices = np.arange(len(positions))
    hashes = np.zeros(len(positions), np.uint64)
    for length in range(1, _LONGEST_STEM + 1):
        long_enough = max_lengths[indices] >= length
        indices = indices[long_enough]
        hashes = extend_hash(
            hashes[long_enough], runs.values[positions[indices] + length - 1]
        )
        is_stem = min_lengths[indices] <= length
        yield length, indices[is_stem], hashes[is_stem]


def _resolve_overlapping_matches(
    places: np.ndarray, lengths: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Return a mask of non-overlapping matches, chosen greedily by highest evidence.

    Matches must be sorted by their start positions, ``places``.
    """
    ends = places + lengths
    overlaps = places[1:] < np.maximum.accumulate(ends)[:-1]
    keep_mask = np.ones(len(places), bool)
    covered = set()
    conflicts = np.flatnonzero(np.append(overlaps, False) | np.append(False, overlaps))
    for match in conflicts[np.argsort(-evidence[conflicts], kind="stable")]:
        span = range(places[match], ends[match])
        keep_mask[match] = covered.isdisjoint(span)
        if keep_mask[match]:
            covered.update(span)
    return keep_mask


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity scorer. Each ``lexicon`` stem is offensive with probability ``1 - exp(-evidence)``."""

    characters: CharacterModel | DistributedCharacterModel
    lexicon: np.ndarray
    evidence: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray]:
        restored = restore_blocks(self.characters, texts)
        return (
            np.concatenate([[], *(self._score_words(*block) for block in restored)]),
        )

    def _matches(self, runs: Ragged, starts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of ``starts`` that match the lexicon, and the evidence for each."""
        evidence = np.zeros(len(starts.values))
        lengths = np.zeros(len(starts.values), np.int8)
        lexicon = pa.array(self.lexicon)
        weights = np.append(self.evidence, 0)
        for length, indices, hashes in _hash_stems(runs, starts):
            stem_weights = weights[
                pc.index_in(pa.array(hashes), lexicon).fill_null(-1).to_numpy()
            ]
            is_stronger = stem_weights > evidence[indices]
            evidence[indices[is_stronger]], lengths[indices[is_stronger]] = (
                stem_weights[is_stronger],
                length,
            )
        indices = np.flatnonzero(evidence)
        # Stems can match by chance inside a run. Scale those matches by their probability of being
        # offensive so that many weak matches do not add up to a high score.
        interior = indices[
            starts.values[indices] > runs.offsets[starts.owners[indices]]
        ]
        evidence[interior] *= -np.expm1(-evidence[interior])
        indices = indices[
            _resolve_overlapping_matches(
                starts.values[indices], lengths[indices], evidence[indices]
            )
        ]
        return indices, evidence[indices]

    def _score_words(self, runs: Ragged, places: Ragged) -> np.ndarray:
        starts = _find_word_starts(runs)
        indices, evidence = self._matches(runs, starts)
        matches_by_run = Ragged(
            np.arange(len(indices)), np.searchsorted(indices, starts.offsets)
        )
        matched_occurrences = np.flatnonzero(matches_by_run.lengths[places.values])
        matches = matches_by_run.take(places.values[matched_occurrences])
        occurrence_ids = matched_occurrences[matches.owners]

        # Windows are measured in letters, with a standalone word counted at the assumed word length.
        unspaced = _is_unspaced(runs.values[starts.values])
        letter_offsets = lengths_to_offsets(
            np.where(unspaced, _LETTERS_PER_WORD // _UNSPACED_LETTERS_PER_WORD, 1)
        )
        widths = np.maximum(np.diff(letter_offsets[starts.offsets]), _LETTERS_PER_WORD)
        positions = lengths_to_offsets(widths[places.values])
        offsets_in_run = (
            letter_offsets[indices]
            - letter_offsets[starts.offsets[matches_by_run.owners]]
        )
        match_positions = positions[occurrence_ids] + offsets_in_run[matches.values]
        text_ids = np.searchsorted(places.offsets, occurrence_ids, "right") - 1
        text_ends = positions[places.offsets[text_ids + 1]]
        window_ends = np.minimum(
            match_positions + _PASSAGE_WORDS * _LETTERS_PER_WORD, text_ends
        )
        # Fixed-point sums are exact, so a score does not depend on the other texts in the block.
        prefix_sums = lengths_to_offsets(
            np.rint(1e6 * evidence[matches.values]).astype(np.int64)
        )
        max_evidence = np.zeros(len(places), np.int64)
        np.maximum.at(
            max_evidence,
            text_ids,
            prefix_sums[np.searchsorted(match_positions, window_ends)]
            - prefix_sums[:-1],
        )
        return max_evidence / (max_evidence + 1e6 * _EVEN_ODDS_EVIDENCE)


def _score(
    lexicon: np.ndarray,
    evidence: np.ndarray,
    characters: CharacterModel,
    texts: pa.Array,
) -> tuple[np.ndarray]:
    return ToxicityModel(characters, lexicon, evidence).score(texts)


def _extract_stems(
    characters: CharacterModel | DistributedCharacterModel, texts: pa.Array
) -> tuple[np.ndarray, list]:
    """Return the distinct stem hashes of the deobfuscated texts and each text's stem indices."""
    stems_by_text = []
    for runs, places in restore_blocks(characters, texts):
        starts = _find_word_starts(runs)
        _, indices, hashes = zip(*_hash_stems(runs, starts))
        run_ids = starts.owners[np.concatenate(indices)]
        offsets = lengths_to_offsets(np.bincount(run_ids, minlength=len(runs)))
        stems = Ragged(
            np.concatenate(hashes)[run_ids.argsort(kind="stable")], offsets
        ).to_lists()
        stems_by_text += [
            stems.take(text_run_ids).flatten().unique() for text_run_ids in places
        ]
    encoded = (
        pa.chunked_array(stems_by_text, pa.uint64())
        .dictionary_encode()
        .combine_chunks()
    )
    stem_ids_by_text = Ragged(
        encoded.indices.to_numpy(),
        lengths_to_offsets(np.fromiter(map(len, stems_by_text), np.int64)),
    )
    return encoded.dictionary.to_numpy(), list(stem_ids_by_text)


def _offence_probabilities(
    held: list, labels: list[int], stem_count: int
) -> np.ndarray:
    doc_freq = np.zeros(stem_count, np.int32)
    for stem_ids in held:
        doc_freq[stem_ids] += 1
    weighted_counts = np.zeros((2, stem_count))
    for stem_ids, label in zip(held, labels):
        if len(stem_ids):
            # Near duplicates share even their rarest stems, so together they count as one example.
            weighted_counts[label, stem_ids] += 1 / np.quantile(doc_freq[stem_ids], 0.1)
    non_toxic, toxic = weighted_counts
    if not (non_toxic.any() and toxic.any()):
        return np.zeros(stem_count)

    odds = toxic.sum() / non_toxic.sum()
    log_factor_per_doc = np.log((1 + odds) / (1 + _OFFENSIVE_LIFT * odds))
    log_bayes_factor = (
        toxic * np.log(_OFFENSIVE_LIFT) + (toxic + non_toxic) * log_factor_per_doc
    )
    posterior = np.exp(-np.logaddexp(0, -log_bayes_factor - np.log(_PRIOR_ODDS)))
    return posterior * toxic / (toxic + _EVEN_ODDS_LIFT * odds * non_toxic + 1)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 4_000,
    max_bytes: int = 16 * 2**20,
) -> ToxicityModel:
    """Fit the character model on all ``docs`` and the lexicon on those with ``labels``.

    The lexicon is fitted on untruncated texts, balanced across labels 0 and 1 and capped at
    ``max_rows`` and ``max_bytes``. Other labels and null ids are ignored, and rows are deduplicated.
    If either class is missing, the lexicon is empty and every text scores 0.
    """
    doc_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    )
    sampled_labels = sample_balanced(
        doc_labels.where("id IS NOT NULL AND label IN (0, 1)"), F.col("id"), max_rows
    )
    doc_texts = docs.select(
        column(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    examples = lookup_join(doc_texts, sampled_labels, ["id"], costly=True).distinct()
    # An id can match any number of texts, so reapply the row limit after the join.
    sample = examples.orderBy("turn", "label", "text").limit(max_rows)
    texts, train_labels = collect_texts(sample, max_bytes)

    characters = fit_character_model(docs, text_col)
    stems, stem_ids_by_text = _extract_stems(characters, texts)
    probabilities = _offence_probabilities(stem_ids_by_text, train_labels, len(stems))
    in_lexicon = probabilities > _MIN_PROBABILITY
    return ToxicityModel(
        characters, stems[in_lexicon], -np.log1p(-probabilities[in_lexicon])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``score``, a value from 0 to 1 that depends only on the row's full text.

    Null and empty texts score 0. All rows, including duplicates, and other columns are preserved.
    """
    score_fn = partial(_score, model.lexicon, model.evidence)
    return apply_character_model(docs, model.characters, text_col, score_fn, _SCHEMA)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    if isinstance(model.characters, DistributedCharacterModel):
        score_fn = partial(_score, model.lexicon, model.evidence)
        scored = model.characters.with_computed(docs, text_col, score_fn, _SCHEMA)
        return scored.where(F.col("score") < threshold).select("row.*")
    score = apply_block_udf(docs, sanitize_text(text_col), model.score, _SCHEMA)[
        "score"
    ]
    return docs.where(score < threshold)
