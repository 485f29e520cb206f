"""Compile a BPE vocabulary into a deterministic transducer from bytes to token counts.

A token sequence is a word's BPE encoding if and only if BPE leaves every adjacent pair unchanged
(Berglund, Martens and van der Merwe, 2024). This defines a nondeterministic automaton over token
boundaries. The weighted subset construction (Mohri, 1997) makes it deterministic: a state is the
set of active hypotheses, and a transition emits the token count common to all of them.
"""

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from acctlens.llm.bpe import merge_rounds
from acctlens.llm.ragged import Ragged, lengths_to_offsets
from acctlens.llm.vocabulary import NO_MERGE, Vocabulary

WORD_END = 256
START = 1

# A transition packs the next state (high bits) and emitted count (low bits). 0 means not compiled.
_TOKEN_COUNT_BITS = 8
_INITIAL_CAPACITY = 2**12
# Above this many states, the state cache is reset before the next block of texts.
_STATES_KEPT = 120_000


class _TokenHypothesis(NamedTuple):
    """A partially matched token, preceded by ``ahead`` tokens that have not been emitted yet.

    Bit ``i`` of ``allowed`` is set if it may complete to token ``first + i`` in lexicographic order.
    """

    prefix: str
    first: int
    allowed: int
    ahead: int


class _TokenAdjacency:
    """Index of which tokens can be adjacent in BPE output. Tokens are numbered lexicographically."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._merges = vocabulary.merges
        self._made_at = np.full(len(vocabulary), -1)
        self._made_at[self._merges[:, 2]] = np.arange(len(self._merges))
        left_ids = self._merges[:, 0]
        self._ranks_by_left = Ragged(
            np.argsort(left_ids),
            lengths_to_offsets(np.bincount(left_ids, minlength=len(vocabulary))),
        )

        def decode_token(token: int) -> str:
            suffix = chr(WORD_END) if vocabulary.ends_word[token] else ""
            return vocabulary.spellings[token].tobytes().decode("latin-1") + suffix

        sorted_tokens = sorted(
            (decode_token(token), token)
            for token in _find_reachable_tokens(vocabulary).tolist()
        )
        self.spellings, self._tokens = map(list, zip(*sorted_tokens))

        # Record each token's leftmost symbol at every merge stage, and the rank that consumes it.
        token_indices = np.arange(len(self._tokens))
        symbols = np.array(self._tokens)
        stages = [(token_indices, symbols, np.full(len(token_indices), NO_MERGE - 1))]
        while (is_merged := self._made_at[symbols] >= 0).any():
            token_indices = token_indices[is_merged]
            rank_limits = self._made_at[symbols[is_merged]]
            symbols = left_ids[rank_limits]
            stages.append((token_indices, symbols, rank_limits))
        token_indices, symbols, rank_limits = map(np.concatenate, zip(*stages))
        order = np.argsort(symbols)
        symbol_offsets = lengths_to_offsets(
            np.bincount(symbols, minlength=len(vocabulary))
        )
        self._opened = Ragged(token_indices[order], symbol_offsets)
        self._opened_until = Ragged(rank_limits[order], symbol_offsets)

    def followers(self, place: int) -> int:
        """Return the bitset of tokens that can follow token ``place`` with no cross-boundary merge."""
        symbol = self._tokens[place]
        rank_limit = NO_MERGE
        boundary_ranks = []
        while rank_limit >= 0:
            ranks = self._ranks_by_left[symbol]
            boundary_ranks.append(ranks[ranks < rank_limit])
            rank_limit = self._made_at[symbol]
            symbol = self._merges[rank_limit, 1]
        ranks = np.concatenate(boundary_ranks)
        right_ids = self._merges[ranks, 1]
        candidates = self._opened.take(right_ids)
        rank_limit = self._opened_until.take(right_ids)
        allowed = np.ones(len(self._tokens), bool)
        allowed[
            candidates.values[np.repeat(ranks, candidates.lengths) <= rank_limit.values]
        ] = False
        return int.from_bytes(np.packbits(allowed, bitorder="little"), "little")


def _find_reachable_tokens(vocabulary: Vocabulary) -> np.ndarray:
    """Return the tokens whose bytes encode back to themselves. No others appear in BPE output."""
    tokens = np.union1d(vocabulary.byte_ids, vocabulary.merges[:, 2])
    token_bytes = vocabulary.spellings.take(tokens)
    is_word_end = np.zeros(len(token_bytes.values), np.int8)
    is_word_end[token_bytes.offsets[1:] - 1] = vocabulary.ends_word[tokens]
    symbols = Ragged(
        vocabulary.byte_ids[is_word_end, token_bytes.values], token_bytes.offsets
    )
    return tokens[merge_rounds(vocabulary, symbols).lengths == 1]


class CountingTransducer:
    """Reads the bytes of words, each followed by ``WORD_END``, and emits their token counts.

    The full transducer would have millions of states, but a corpus visits few of them. Transitions
    are therefore compiled lazily on first use and cached in a table.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._neighbours = _TokenAdjacency(vocabulary)
        self._marks_word_ends = bool(vocabulary.ends_word.any())
        self._forget()

    def _forget(self) -> None:
        self._states: list[tuple[_TokenHypothesis, ...] | None] = [None, ()]
        self._numbers = {(): START}
        self._followers: dict[int, int] = {}
        self._table = np.zeros((WORD_END + 1, START + 1), np.int32)

    def trim(self) -> None:
        """Reset the cache if it exceeds the state limit. This may invalidate existing state ids."""
        if len(self._states) > _STATES_KEPT:
            self._forget()

    def run(
        self, states: np.ndarray, steps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state over its column of ``steps``. Return final states and token counts."""
        emitted = np.zeros(len(states), np.int32)
        for symbols in steps:
            transitions = self._table.take(
                symbols.astype(np.int64) * self._table.shape[1] + states
            )
            if not transitions.all():
                cache_misses = np.flatnonzero(transitions == 0)
                for state, symbol in set(
                    zip(states[cache_misses].tolist(), symbols[cache_misses].tolist())
                ):
                    self._compile(state, symbol)
                transitions[cache_misses] = self._table[
                    symbols[cache_misses], states[cache_misses]
                ]
            emitted += transitions & (2**_TOKEN_COUNT_BITS - 1)
            states = transitions >> _TOKEN_COUNT_BITS
        return states, emitted

    def _compile(self, state: int, symbol: int) -> None:
        hypotheses, emitted = self._advance(self._states[state], symbol)
        next_state = self._numbers.setdefault(hypotheses, len(self._states))
        if next_state == len(self._states):
            self._states.append(hypotheses)
        if next_state == self._table.shape[1]:
            # Copy only the rows in use. Rows for unseen bytes are never written, so use no memory.
            used_rows = np.flatnonzero(self._table.any(axis=1))
            resized = np.zeros(
                (WORD_END + 1, max(_INITIAL_CAPACITY, 2 * next_state)), np.int32
            )
            resized[used_rows, :next_state] = self._table[used_rows]
            self._table = resized
        self._table[symbol, state] = next_state << _TOKEN_COUNT_BITS | emitted

    def _advance(
        self, hypotheses: tuple[_TokenHypothesis, ...], symbol: int
    ) -> tuple[tuple[_TokenHypothesis, ...], int]:
        if symbol == WORD_END:
            if self._marks_word_ends:
                hypotheses = self._narrowed(hypotheses, symbol)
            return (), sum(
                hypothesis.ahead + 1
                for hypothesis in hypotheses
                if self._is_token(hypothesis)
            )
        successors = [
            _TokenHypothesis(
                "", 0, self._followers_of(hypothesis.first), hypothesis.ahead + 1
            )
            for hypothesis in hypotheses
            if self._is_token(hypothesis)
        ]
        active = self._narrowed(
            [*hypotheses, *successors] or [_TokenHypothesis("", 0, -1, 0)], symbol
        )
        emitted = min(hypothesis.ahead for hypothesis in active)
        return (
            tuple(
                _TokenHypothesis(*hypothesis[:3], hypothesis.ahead - emitted)
                for hypothesis in active
            ),
            emitted,
        )

    def _is_token(self, hypothesis: _TokenHypothesis) -> bool:
        return (
            bool(hypothesis.allowed & 1)
            and self._neighbours.spellings[hypothesis.first] == hypothesis.prefix
        )

    def _followers_of(self, place: int) -> int:
        if place not in self._followers:
            self._followers[place] = self._neighbours.followers(place)
        return self._followers[place]

    def _narrowed(
        self, hypotheses: list[_TokenHypothesis], symbol: int
    ) -> list[_TokenHypothesis]:
        """Extend each hypothesis with ``symbol``, pruning those that match no allowed token."""
        spellings, active = self._neighbours.spellings, []
        for prefix, first, allowed, pending_count in hypotheses:
            low = bisect_left(spellings, new_prefix := prefix + chr(symbol), first)
            high = bisect_left(spellings, prefix + chr(symbol + 1), low)
            if new_allowed := (allowed >> (low - first)) & ((1 << (high - low)) - 1):
                active.append(
                    _TokenHypothesis(new_prefix, low, new_allowed, pending_count)
                )
        return active
