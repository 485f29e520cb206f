"""Restore words obfuscated with leetspeak, spacing or repeated letters.

Uses a noisy channel model. Each observed character can decode to itself, a lookalike letter, a word
boundary or nothing, each at a cost. These candidates form a lattice, and the Viterbi algorithm
finds the lowest-cost path through it under a character language model.
"""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from acctlens import settings
from acctlens.llm.grams import (
    NGRAM_COLUMNS,
    GramCounts,
    count_suffixes,
    get_suffixes,
    extend_ngrams,
    ngrams_to_table,
    ngrams_from_table,
)
from acctlens.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, slice_by_size
from acctlens.llm.words import is_letter, split_words
from acctlens.llm.workers import (
    blocks,
    prepare_workers,
    share,
    sanitize_text,
    with_computed,
)
from acctlens.plans.scratch import materialize, materialize_measured, scratch_scope
from acctlens.plans.skew import Salting, total_bytes_expr

# Letters that each digit, symbol or Cyrillic homoglyph can represent. An asterisk masks any vowel.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "\N{CYRILLIC SMALL LETTER A}": "a",
    "\N{CYRILLIC SMALL LETTER IE}": "e",
    "\N{CYRILLIC SMALL LETTER O}": "o",
    "\N{CYRILLIC SMALL LETTER ER}": "p",
    "\N{CYRILLIC SMALL LETTER ES}": "c",
    "\N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}": "i",
}

# Cost of each obfuscation as a negative natural log probability. The literal decoding costs 0.
_LOOKALIKE_COST = 1.0
_TRAILING_SIGN_COST = 4.0
_FILLER_COST = 1.0
_FILLER_DIGIT_COST = 5.0
_DOUBLING_COST = 5.0
_STRETCHING_COST = 0.5
_INNER_BOUNDARY_COST = 3.0
# Prune paths whose cost exceeds the best path at the same position by more than this.
_BEAM_THRESHOLD = 14.0
# Also cap the paths per span: in a table of digits, thousands stay within the beam threshold.
_MAX_PATHS = 32
# Cap the cost so that keeping an unknown word stays cheaper than rewriting it at any corpus size.
_MAX_CHARACTER_COST = 10.0

_BOUNDARY, _NOTHING = ord(" "), 0
_CONTEXT_LENGTH = 4
_UNIFORM_PROBABILITY = 1 / 64
# Weight of the lower-order estimate, as a pseudocount.
_SMOOTHING = 8.0
# A state is the trailing n-gram of the current word, or 0 between words.
_WORD_START = 0
_MIN_SPACED_WORD_LENGTH = 3
_CHARACTERS_PER_BATCH = 2**18
# Long spans are decoded in windows, with margins many times the model's context length.
_WINDOW, _MARGIN = 256, 32


def _get_contexts(states: np.ndarray) -> np.ndarray:
    """Return each state's context for the next character, using the boundary at a word start."""
    contexts = np.broadcast_to(states, (2, states.shape[-1])).astype(
        np.int64, order="C"
    )
    contexts[1, contexts[1] == _WORD_START] = _BOUNDARY
    return contexts


def _advance_states(states: np.ndarray, chars: np.ndarray) -> np.ndarray:
    next_states = get_suffixes(
        extend_ngrams(_get_contexts(states), chars), _CONTEXT_LENGTH
    )
    return np.where(chars == _BOUNDARY, _WORD_START, next_states)


def _normalise_spans(spans: list[str]) -> Ragged:
    """Convert each span to lowercase NFKC code points, terminated by a boundary."""
    normalised = unicodedata.normalize("NFKC", "\n".join([*spans, ""])).lower()
    chars = Ragged.code_points([normalised]).values.copy()
    ends = np.flatnonzero(chars == ord("\n"))
    chars[ends] = _BOUNDARY
    return Ragged(chars, np.append(0, ends + 1))


def _detect_repeats(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for repeats of the previous character and repeats in runs of three or more."""
    is_repeat = (chars == np.roll(chars, 1)) & (chars != _BOUNDARY)
    return is_repeat, is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))


def _count_block_ngrams(texts: pa.Array) -> pa.Table:
    """Count n-grams in unobfuscated words: one run of letters, no digits or tripled letters."""
    words, word_ids = split_words(texts)
    spans = _normalise_spans(words)
    is_alpha = is_letter(spans.values)
    is_word_end = ~is_alpha & np.roll(is_alpha, 1)
    is_noisy = (is_alpha & _detect_repeats(spans.values)[1]) | (
        spans.values - ord("0") < 10
    )
    is_clean = (spans.sums(is_word_end, np.int32) == 1) & ~spans.reduce(
        np.logical_or, is_noisy
    )
    spans = spans.where((is_alpha | is_word_end) & np.repeat(is_clean, spans.lengths))
    chars = np.where(is_letter(spans.values), spans.values, _BOUNDARY)

    states = np.full((2, len(chars)), _WORD_START)
    for _ in range(_CONTEXT_LENGTH):
        states = np.roll(_advance_states(states, chars), 1, axis=1)
    frequencies = np.repeat(
        np.bincount(word_ids.values, minlength=len(words)), spans.lengths
    )
    ngrams = ngrams_to_table(
        extend_ngrams(_get_contexts(states), chars), often=frequencies
    )
    counts = ngrams.group_by(NGRAM_COLUMNS, use_threads=False).aggregate(
        [("often", "sum")]
    )
    return counts.rename_columns([*NGRAM_COLUMNS, "count"])


@cache
def _build_lookalike_table() -> Ragged:
    """Map code points to lookalike letters, with a final empty row for clipped lookups."""
    code_points = range(max(map(ord, LOOKALIKES)) + 2)
    return Ragged.code_points(
        [LOOKALIKES.get(chr(code_point), "") for code_point in code_points]
    )


def _build_lattice(spans: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each character's candidate decodings (literal first) and their costs."""
    chars = spans.values
    is_alpha = is_letter(spans.values)
    is_digit, (is_repeat, is_elongated) = chars - ord("0") < 10, _detect_repeats(chars)
    # A symbol is trailing if no alphanumeric follows in its span, and inner if it has one each side.
    alnum_count = np.cumsum(is_alpha | is_digit)
    alnum_before = np.append(0, alnum_count[:-1])
    is_trailing = alnum_before == np.repeat(
        alnum_count[spans.offsets[1:] - 1], spans.lengths
    )
    is_inner = (
        ~is_alpha
        & ~is_trailing
        & (alnum_count > np.repeat(alnum_before[spans.offsets[:-1]], spans.lengths))
    )
    # A trailing symbol after an unobfuscated word is most likely punctuation.
    is_trailing &= np.repeat(
        spans.reduce(np.logical_and, is_alpha | is_trailing), spans.lengths
    )

    table = _build_lookalike_table()
    lookalike_idx = np.flatnonzero(table.lengths.take(chars, mode="clip"))
    substitutions = table.take(chars[lookalike_idx])
    lookalike_idx = np.repeat(lookalike_idx, substitutions.lengths)
    skip_idx = np.flatnonzero(is_inner | is_repeat)
    repeat_costs = np.where(is_elongated[skip_idx], _STRETCHING_COST, _DOUBLING_COST)
    filler_costs = np.where(
        (is_digit & ~is_elongated)[skip_idx], _FILLER_DIGIT_COST, _FILLER_COST
    )

    positions = np.concatenate([np.arange(len(chars)), lookalike_idx, skip_idx])
    candidates = [
        np.where(is_alpha, chars, _BOUNDARY),
        substitutions.values,
        0 * chars[skip_idx],
    ]
    costs = [
        np.where(is_inner, _INNER_BOUNDARY_COST, 0),
        np.where(is_trailing[lookalike_idx], _TRAILING_SIGN_COST, _LOOKALIKE_COST),
        np.where(is_alpha[skip_idx], repeat_costs, filler_costs),
    ]
    order = np.argsort(positions, kind="stable")
    arcs = Ragged(
        np.concatenate(candidates)[order], lengths_to_offsets(np.bincount(positions))
    )
    return arcs, np.concatenate(costs)[order]


def _best_paths(spans: np.ndarray, states: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return indices of the best in-beam path per span and state. Input must be sorted by span."""
    starts = np.flatnonzero(np.diff(spans, prepend=-1))
    min_costs = np.repeat(
        np.minimum.reduceat(costs, starts), np.diff(starts, append=len(spans))
    )
    beam = np.flatnonzero(costs <= min_costs + _BEAM_THRESHOLD)
    same_span = spans[beam[1:]] == spans[beam[:-1]]
    candidates = beam[np.append(same_span, False) | np.append(False, same_span)]
    keys = np.vstack([states.take(candidates, axis=-1), spans[candidates]])
    order = np.lexsort((costs[candidates], *keys))
    dominated = candidates[order[1:]][~np.diff(keys.take(order, axis=1)).any(axis=0)]
    best = np.delete(beam, np.searchsorted(beam, dominated))

    oversized = best[np.bincount(spans[best])[spans[best]] > _MAX_PATHS]
    oversized = oversized[np.lexsort((costs[oversized], spans[oversized]))]
    current = oversized[_MAX_PATHS:]
    lagged = oversized[:-_MAX_PATHS]
    return np.delete(
        best, np.searchsorted(best, current[spans[current] == spans[lagged]])
    )


def _compute_window_bounds(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return window bounds as four rows: start and end with margins, then without."""
    counts = -((starts - ends) // _WINDOW)
    starts = np.repeat(starts, counts)
    ends = np.repeat(ends, counts)
    core_starts = starts + _WINDOW * concat_ranges(0 * counts, counts)
    return np.add.outer([-_MARGIN, _WINDOW + _MARGIN, 0, _WINDOW], core_starts).clip(
        starts, ends
    )


def _iter_ambiguous_windows(observed: Ragged) -> Iterator[tuple[Ragged, np.ndarray]]:
    """Yield batches of window characters and bounds for spans with multiple decodings."""
    is_alpha = is_letter(observed.values)
    is_word_end = ~is_alpha & np.roll(is_alpha, 1)
    # Most spans are just letters and punctuation, so their lattices have a single path.
    is_lookalike = (
        _build_lookalike_table().lengths.take(observed.values, mode="clip") > 0
    )
    has_branches = observed.reduce(
        np.logical_or, is_lookalike | (is_alpha & _detect_repeats(observed.values)[0])
    )
    ambiguous = np.flatnonzero(
        has_branches | (observed.sums(is_word_end, np.int32) > 1)
    )
    bounds = _compute_window_bounds(
        observed.offsets[ambiguous], observed.offsets[ambiguous + 1]
    )
    for chunk in slice_by_size(bounds[1] - bounds[0], _CHARACTERS_PER_BATCH):
        starts, ends = bounds[:2, chunk]
        windows = Ragged.cut_from(observed.values, starts, ends - starts)
        windows.values[windows.offsets[1:] - 1] = _BOUNDARY
        yield windows, bounds[:, chunk]


def _iter_candidate_ngrams(observed: Ragged) -> Iterator[pa.Table]:
    """Yield every n-gram on any lattice path, in tables of bounded size that may overlap."""
    arcs, _ = _build_lattice(observed)
    emitting_arcs = arcs.where(arcs.values != _NOTHING)
    # A segment ends at an unskippable character. Before that, anything that can follow a letter can
    # also follow an earlier occurrence of it, so only the nearest occurrence needs to be expanded.
    skippable = emitting_arcs.lengths < arcs.lengths
    segment_ids = lengths_to_offsets(~skippable)[:-1]
    order = np.argsort(emitting_arcs.values, kind="stable")
    chars = emitting_arcs.values[order]
    positions = emitting_arcs.owners[order]
    is_repeat = (chars[1:] == chars[:-1]) & skippable[positions[1:]]
    after_previous = np.append(0, np.where(is_repeat, positions[:-1] + 1, 0))
    min_origins = np.maximum(
        after_previous, np.searchsorted(segment_ids, segment_ids[positions])
    )
    origins = concat_ranges(min_origins, positions - min_origins + 1)
    arc_ids = np.repeat(np.arange(len(positions)), positions - min_origins + 1)
    nearest_arcs = Ragged(
        arc_ids[np.argsort(origins, kind="stable")],
        lengths_to_offsets(np.bincount(origins)),
    )
    arc_counts = nearest_arcs.lengths

    def expand_ngrams(
        ngrams: np.ndarray, starts: np.ndarray, length: int
    ) -> Iterator[pa.Table]:
        for chunk in slice_by_size(arc_counts[starts], _CHARACTERS_PER_BATCH):
            next_arcs = nearest_arcs.take(starts[chunk])
            next_chars = chars[next_arcs.values]
            extended = extend_ngrams(
                ngrams[:, chunk].take(next_arcs.owners, axis=1), next_chars
            )
            # Each span's final boundary also starts the next span, wrapping around to the first.
            next_starts = (positions[next_arcs.values] + 1) % len(arcs)
            candidates = ngrams_to_table(
                extended, stretch=segment_ids[next_starts], start=next_starts
            )
            yield candidates.group_by(NGRAM_COLUMNS, use_threads=False).aggregate([])
            if length < _CONTEXT_LENGTH:
                extendable = (
                    candidates.filter(next_chars != _BOUNDARY) if length else candidates
                )
                grouped = extendable.group_by(
                    [*NGRAM_COLUMNS, "stretch"], use_threads=False
                )
                earliest = grouped.aggregate([("start", "min")])
                yield from expand_ngrams(
                    ngrams_from_table(earliest),
                    earliest["start_min"].to_numpy(),
                    length + 1,
                )

    yield ngrams_to_table(np.zeros((2, 1), np.int64))
    yield from expand_ngrams(
        np.zeros((2, len(arcs)), np.int64), np.arange(len(arcs)), 0
    )


def _iter_required_ngrams(texts: pa.Array) -> Iterator[pa.Table]:
    """Yield all n-grams whose counts may be needed to decode the texts."""
    spans, _ = _join_spaced_characters(*split_words(texts))
    for windows, _ in _iter_ambiguous_windows(_normalise_spans(spans)):
        yield from _iter_candidate_ngrams(windows)


@dataclass(frozen=True)
class CharacterModel:
    """An interpolated character 5-gram model of words, with exact counts in memory."""

    counts: GramCounts

    def costs(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        contexts = _get_contexts(states)
        probabilities = np.full(len(chars), _UNIFORM_PROBABILITY)
        ngrams = extend_ngrams(contexts, chars)
        rows = np.arange(len(chars))
        for length in range(_CONTEXT_LENGTH + 1):
            # A letter or boundary follows every context, so its total equals its n-gram count.
            total = self.counts.of(get_suffixes(contexts.take(rows, axis=1), length))
            rows, total = rows[total > 0], total[total > 0]
            count = self.counts.of(get_suffixes(ngrams.take(rows, axis=1), length + 1))
            probabilities[rows] = (count + _SMOOTHING * probabilities[rows]) / (
                total + _SMOOTHING
            )
        return np.minimum(-np.log(probabilities), _MAX_CHARACTER_COST)

    def _viterbi(self, observed: Ragged) -> np.ndarray:
        """Return the decoding of each character, advancing all spans one character per step."""
        arcs, arc_costs = _build_lattice(observed)
        arc_counts = arcs.lengths
        lengths = observed.lengths
        spans = np.arange(len(observed))
        states = np.full((2, len(spans)), _WORD_START)
        costs = np.zeros(len(spans))
        backpointers, active = [], spans
        while len(active):
            positions = observed.offsets[spans[active]] + len(backpointers)
            arc_ids = concat_ranges(arcs.offsets[positions], arc_counts[positions])
            parents = np.repeat(active, arc_counts[positions])
            spans = spans[parents]
            states = states.take(parents, axis=1)
            chars = arcs.values[arc_ids]
            is_epsilon = (chars == _NOTHING) | (
                (chars == _BOUNDARY) & (states[1] == _WORD_START)
            )
            costs = costs[parents] + arc_costs[arc_ids]
            emitting = np.flatnonzero(~is_epsilon)
            costs[emitting] += self.costs(
                states.take(emitting, axis=1), chars[emitting]
            )
            states = np.where(is_epsilon, states, _advance_states(states, chars))

            beam = _best_paths(spans, states, costs)
            spans = spans[beam]
            states = states.take(beam, axis=1)
            costs = costs[beam]
            is_finished = lengths[spans] == len(backpointers) + 1
            chars = np.where(is_epsilon, _NOTHING, chars)[beam]
            finished = np.flatnonzero(is_finished)
            backpointers.append(
                (parents[beam].astype(np.int32), chars, finished, spans[finished])
            )
            active = np.flatnonzero(~is_finished)

        # The final boundary merges all paths into one state, leaving one path per span to backtrack.
        decoded, (paths, starts) = np.zeros_like(observed.values), np.empty(
            (2, 0), np.int64
        )
        for step, (parents, chars, finished, spans) in reversed(
            list(enumerate(backpointers))
        ):
            paths = np.append(paths, finished)
            starts = np.append(starts, observed.offsets[spans])
            decoded[starts + step] = chars[paths]
            paths = parents[paths]
        return decoded

    def read(self, spans: list[str]) -> Ragged:
        """Return the most likely decoding of each span, with a boundary after every word.

        A long span's windows are decoded together, so it takes no more steps than a single window.
        """
        observed = _normalise_spans(spans)
        is_alpha = is_letter(observed.values)
        is_word_end = ~is_alpha & np.roll(is_alpha, 1)
        decoded = np.where(
            is_alpha, observed.values, is_word_end * np.uint32(_BOUNDARY)
        )

        for windows, (starts, _, core_starts, core_ends) in _iter_ambiguous_windows(
            observed
        ):
            core_idx = concat_ranges(
                windows.offsets[:-1] + core_starts - starts, core_ends - core_starts
            )
            decoded[concat_ranges(core_starts, core_ends - core_starts)] = (
                self._viterbi(windows)[core_idx]
            )

        # Adjacent windows may both emit the same word boundary, so collapse consecutive boundaries.
        decoded[observed.offsets[1:] - 1] = _BOUNDARY
        emitted = Ragged(decoded, observed.offsets).where(decoded != _NOTHING)
        is_boundary = emitted.values == _BOUNDARY
        return emitted.where(~(is_boundary & np.roll(is_boundary, 1)))

    def restore(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return the boundary-terminated restored words and each text's indices into them."""
        spans, span_ids = _join_spaced_characters(*split_words(texts))
        decoded = self.read(spans)
        offsets = np.append(0, np.flatnonzero(decoded.values == _BOUNDARY) + 1)
        word_ids = Ragged(
            np.arange(len(offsets) - 1), np.searchsorted(offsets, decoded.offsets)
        )
        return Ragged(decoded.values, offsets), word_ids.take(span_ids.values).joined(
            span_ids.offsets
        )

    def restored_texts(self, texts: pa.Array) -> tuple[list[str]]:
        words, word_ids = self.restore(texts)
        restored = words.take(word_ids.values).joined(word_ids.offsets)
        return ([text[:-1].tobytes().decode("utf-32-le") for text in restored],)


def _join_spaced_characters(
    words: list[str], places: Ragged
) -> tuple[list[str], Ragged]:
    """Merge each run of single-character tokens into one span, since its spaces may be filler."""
    is_single_char = np.fromiter(
        (not word[1:].rstrip(".,;:!?") for word in words), bool
    )
    token_mask = is_single_char[places.values]
    continues_run = np.append(token_mask & np.roll(token_mask, 1), False)
    continues_run[places.offsets] = False
    first_idx, last_idx = np.flatnonzero(np.diff(continues_run)).reshape(-1, 2).T
    is_long_enough = last_idx - first_idx + 1 >= _MIN_SPACED_WORD_LENGTH
    first_idx, last_idx = first_idx[is_long_enough], last_idx[is_long_enough]

    merged_spans = [
        " ".join(
            [words[word_id] for word_id in places.values[first : last + 1].tolist()]
        )
        for first, last in zip(first_idx.tolist(), last_idx.tolist())
    ]
    span_ids = places.values.copy()
    keep_mask = np.ones(len(token_mask), bool)
    span_ids[first_idx] = len(words) + np.arange(len(merged_spans))
    keep_mask[concat_ranges(first_idx + 1, last_idx - first_idx)] = False
    return words + merged_spans, Ragged(span_ids, places.offsets).where(keep_mask)


@dataclass(frozen=True)
class DistributedCharacterModel:
    """A character model whose ``counts`` table ``(head, tail, count)`` is too large to broadcast.

    Texts are grouped into blocks, keyed by ``parcel``, and each block is joined with the counts its
    ambiguous spans may need. The results are identical to those of the in-memory model.
    """

    counts: DataFrame

    def _counts_for(self, blocks_df: DataFrame) -> DataFrame:
        def emit_lookup_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block_ids = batch["parcel"].to_numpy()
                for block_id in np.unique(block_ids):
                    for ngrams in _iter_required_ngrams(
                        batch["text"].filter(block_ids == block_id)
                    ):
                        keys = ngrams.append_column(
                            "parcel", pa.repeat(block_id, len(ngrams))
                        )
                        yield from keys.to_batches()

        keys_df = blocks_df.mapInArrow(
            emit_lookup_keys, "head bigint, tail bigint, parcel bigint"
        ).distinct()
        required_df, row_count = materialize_measured(keys_df, "count(*)")
        return Salting.of(required_df, NGRAM_COLUMNS, row_count).join(
            required_df, self.counts
        )

    def with_computed(
        self,
        docs: DataFrame,
        text_col: str,
        compute: Callable[[CharacterModel, pa.Array], tuple],
        schema: str,
    ) -> DataFrame:
        """Return each row of ``docs`` as a ``row`` struct, plus the fields from ``compute``."""
        broadcast_fn = share(docs.sparkSession, compute)
        output_schema = StructType.fromDDL(f"key bigint, {schema}")
        arrow_schema = to_arrow_schema(output_schema)

        def assign_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in blocks(batch["text"]):
                    rows = batch[block]
                    yield rows.append_column(
                        "parcel", pa.repeat(rows["key"][0], len(rows))
                    )

        def decode(rows: pa.Table, counts: pa.Table) -> pa.Table:
            model = CharacterModel(GramCounts.from_arrow(counts))
            results = broadcast_fn.value(model, rows["text"].combine_chunks())
            return pa.table(
                [rows["key"], *map(pa.array, results)], arrow_schema.names
            ).cast(arrow_schema)

        key = F.monotonically_increasing_id().alias("key")
        keyed_df = materialize(docs.select(F.struct("*").alias("row"), key))
        texts_df = keyed_df.select("key", F.col("row")[text_col].alias("text"))
        texts_df = texts_df.withColumn("text", sanitize_text("text"))
        blocks_df = materialize(
            texts_df.mapInArrow(assign_blocks, "key bigint, text string, parcel bigint")
        )
        cogrouped = blocks_df.groupBy("parcel").cogroup(
            self._counts_for(blocks_df).groupBy("parcel")
        )
        return keyed_df.join(cogrouped.applyInArrow(decode, output_schema), "key").drop(
            "key"
        )


def apply_character_model(
    docs: DataFrame,
    model: CharacterModel | DistributedCharacterModel,
    text_col: str,
    compute: Callable[[CharacterModel, pa.Array], tuple],
    schema: str,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``compute`` with the model."""
    if isinstance(model, CharacterModel):
        return with_computed(
            docs, sanitize_text(text_col), partial(compute, model), schema
        )
    row = F.col("row")
    for name in StructType.fromDDL(schema).names:
        row = row.withField(name, F.col(name))
    result_df = model.with_computed(docs, text_col, compute, schema)
    return result_df.select(row.alias("row")).select("row.*")


def restore_blocks(
    model: CharacterModel | DistributedCharacterModel, texts: pa.Array
) -> Iterator[tuple[Ragged, Ragged]]:
    """Restore in-memory texts block by block, in the format of ``CharacterModel.restore``."""
    if isinstance(model, CharacterModel):
        yield from (model.restore(texts[block]) for block in blocks(texts))
    elif len(texts):
        indexed_texts = pa.table({"place": np.arange(len(texts)), "text": texts})
        with scratch_scope():
            restored_df = deobfuscate(
                model.counts.sparkSession.createDataFrame(indexed_texts), model
            )
            sorted_table = (
                restored_df.select("place", "restored").toArrow().sort_by("place")
            )
        restored = sorted_table["restored"].combine_chunks()
        for block in blocks(restored):
            words, word_ids = split_words(restored[block])
            terminated_words = Ragged.code_points([f"{word} " for word in words])
            yield terminated_words, word_ids.where(
                terminated_words.lengths[word_ids.values] > 1
            )


def fit_character_model(
    docs: DataFrame, text_col: str = "text"
) -> CharacterModel | DistributedCharacterModel:
    """Fit a model on all unobfuscated words. If there are none, every letter is equally likely.

    The counts table has one row per n-gram and is collected only if it is small enough to broadcast.
    """
    prepare_workers(docs.sparkSession)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                yield from _count_block_ngrams(batch["text"][block]).to_batches()

    texts_df = docs.select(sanitize_text(text_col).alias("text"))
    totals_df = count_suffixes(
        texts_df.mapInArrow(count_ngrams, "head bigint, tail bigint, count bigint")
    )
    counts_df, size_bytes = materialize_measured(totals_df, total_bytes_expr(totals_df))
    if size_bytes > settings.broadcast_bytes(docs.sparkSession):
        return DistributedCharacterModel(counts_df)
    return CharacterModel(GramCounts.from_arrow(counts_df.toArrow()))


def deobfuscate(
    docs: DataFrame,
    model: CharacterModel | DistributedCharacterModel,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``restored``: the most likely decoding, as space-separated lowercase words.

    Null or empty text yields an empty string. All rows and other columns are preserved.
    """
    return apply_character_model(
        docs, model, text_col, CharacterModel.restored_texts, "restored string"
    )
