"""Byte-level BPE as a lazily determinised finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if BPE leaves each adjacent pair
unchanged (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). The
merges thus define a nondeterministic transducer that hypothesises token boundaries and validates each
against the previous token. A deterministic state is the set of active hypotheses, and tokens are
emitted as soon as all hypotheses agree on them. The required lookahead depends only on the merges.
"""

import marshal
from array import array

import numpy as np

from spokecast.llm.runtime import offsets, concat_ranges

Tokens = tuple[int, ...]
# Each hypothesis holds its completed but unemitted tokens and the byte prefix of the next token.
Hypotheses = list[tuple[Tokens, bytes]]

_INITIAL_HYPOTHESES: Hypotheses = [((), b"")]
_END_OF_PIECE = 256
_ALPHABET_SIZE = 257
_TABLE_SLOTS = 2_097_143
_MIN_VECTORIZED_BATCH = 16


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Return the ids of the two tokens that BPE merges last to form ``token``."""
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in zip(parts, parts[1:])
        ]
        i = pair_ranks.index(min(pair_ranks))
        if pair_ranks[i] >= token_rank:
            raise ValueError(f"Token {token!r} is no merge of two earlier tokens.")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]


class NondeterministicTransducer:
    """Nondeterministic transducer that extends and prunes tokenisation hypotheses one byte at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._halves = {
            rank: _find_last_merge(token, ranks)
            for token, rank in ranks.items()
            if len(token) > 1
        }
        self._merged = {pair: rank for rank, pair in self._halves.items()}
        self._unfinished = {
            token[:end] for token in ranks for end in range(1, len(token))
        }

    def advance(self, hypotheses: Hypotheses, symbol: int) -> tuple[Hypotheses, Tokens]:
        """Return the next hypotheses (the last ends a token here) and their common token prefix to emit."""
        if symbol == _END_OF_PIECE:
            return _INITIAL_HYPOTHESES, hypotheses[-1][0]
        byte = bytes((symbol,))
        active = []
        completed = None
        for tokens, prefix in hypotheses:
            prefix += byte
            if prefix in self._unfinished:
                active.append((tokens, prefix))
            if completed is None and (token := self._ranks.get(prefix)) is not None:
                if not tokens or self._stay_apart(tokens[-1], token):
                    completed = (*tokens, token)
        common_len = len(completed)
        for tokens, _ in active:
            while tokens[:common_len] != completed[:common_len]:
                common_len -= 1
        active.append((completed, b""))
        return [(tokens[common_len:], prefix) for tokens, prefix in active], completed[
            :common_len
        ]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether no merge crosses the boundary between two tokens before both are complete.

        Undoes the tokens' merges in reverse order. Among merges of equal rank, BPE applies the leftmost first.
        """
        rank_limit = float("inf")
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            left_rank = left if left in self._halves else -1
            right_rank = right if right in self._halves else -1
            if left_rank > right_rank:
                rank_limit, left = left, self._halves[left][1]
            elif right_rank >= 0:
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False


class Transducer:
    """Deterministic transducer whose states and arcs are built lazily on first use.

    An arc is keyed by state and symbol, and packs its target state in the high bits and its output id in
    the low 32 bits. A direct-mapped cache of the arcs allows vectorised transitions across many pieces.

    Args:
        ranks: Mapping from token bytes to id. Lower ids are merged first. All 256 bytes must be tokens,
            and every longer token must be a merge of two earlier ones.
        max_arcs: Number of arcs at which the transducer is cleared and lazily rebuilt. This bounds
            memory use and never changes the output.
    """

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = 600_000):
        self._guesser = NondeterministicTransducer(ranks)
        self._max_arcs = max_arcs
        self._forget_outputs()

    def encode(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each piece ``data[bounds[i]:bounds[i + 1]]`` and return the flat token ids and per-piece offsets."""
        if len(self._outputs) >= self._max_arcs:
            self._forget_outputs()
        symbols = np.insert(
            data[: bounds[-1]].astype(np.int16), bounds[1:], _END_OF_PIECE
        )
        bounds = bounds + np.arange(len(bounds))
        output_ids = self._run(symbols, bounds)
        output_bounds = np.array(self._output_bounds)
        emit_positions = np.flatnonzero(output_ids)
        starts = output_bounds[output_ids[emit_positions]]
        counts = output_bounds[output_ids[emit_positions] + 1] - starts
        token_ids = np.array(self._output_ids, np.int32)[concat_ranges(starts, counts)]
        return token_ids, offsets(counts)[np.searchsorted(emit_positions, bounds)]

    def _run(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the output id for every symbol. Steps are vectorised across pieces until few remain."""
        output_ids = np.empty(len(symbols), np.int32)
        positions, ends = bounds[:-1], bounds[1:]
        states = np.zeros(len(positions), np.int64)
        while len(positions) >= _MIN_VECTORIZED_BATCH:
            if len(self._arcs) >= self._max_arcs:
                states = np.array(self._forget_arcs(states.tolist()))
            arcs = self._arcs_of(states * _ALPHABET_SIZE + symbols[positions])
            output_ids[positions] = arcs & 0xFFFFFFFF
            has_next = positions + 1 < ends
            positions = positions[has_next] + 1
            ends = ends[has_next]
            states = arcs[has_next] >> 32
        active_states = states.tolist()
        for i, (start, end) in enumerate(zip(positions, ends)):
            for pos, symbol in enumerate(symbols[start:end].tolist(), start):
                if len(self._arcs) >= self._max_arcs:
                    active_states = self._forget_arcs(active_states)
                active_states[i], output_ids[pos] = divmod(
                    self._arc(active_states[i] * _ALPHABET_SIZE + symbol), 2**32
                )
        return output_ids

    def _arcs_of(self, keys: np.ndarray) -> np.ndarray:
        cached_keys, arcs = self._table.take(keys % _TABLE_SLOTS, axis=0).T
        misses = np.flatnonzero(cached_keys != keys)
        if len(misses):
            missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
            resolved_arcs = np.array([self._arc(key) for key in missing_keys.tolist()])
            self._table[missing_keys % _TABLE_SLOTS] = np.column_stack(
                [missing_keys, resolved_arcs]
            )
            arcs[misses] = resolved_arcs[inverse]
        return arcs

    def _arc(self, key: int) -> int:
        if key not in self._arcs:
            state, symbol = divmod(key, _ALPHABET_SIZE)
            hypotheses, tokens = self._guesser.advance(
                marshal.loads(self._guesses[state]), symbol
            )
            # Marshal version 2 has no shared references, so equal hypotheses serialise to identical bytes.
            self._arcs[key] = self._state(
                marshal.dumps(hypotheses, 2)
            ) << 32 | self._output(tokens)
        return self._arcs[key]

    def _state(self, serialised_hypotheses: bytes) -> int:
        if serialised_hypotheses not in self._states:
            self._states[serialised_hypotheses] = len(self._guesses)
            self._guesses.append(serialised_hypotheses)
        return self._states[serialised_hypotheses]

    def _output(self, tokens: Tokens) -> int:
        if tokens not in self._outputs:
            self._outputs[tokens] = len(self._outputs)
            self._output_ids.extend(tokens)
            self._output_bounds.append(len(self._output_ids))
        return self._outputs[tokens]

    def _forget_arcs(self, active_states: list[int]) -> list[int]:
        """Evict all arcs and all states except the start state and ``active_states``; return the latter's new ids."""
        retained = [
            marshal.dumps(_INITIAL_HYPOTHESES, 2),
            *(self._guesses[state] for state in active_states),
        ]
        self._guesses, self._states, self._arcs = [], {}, {}
        self._table = np.full((_TABLE_SLOTS, 2), -1, np.int64)
        return [self._state(hypotheses) for hypotheses in retained][1:]

    def _forget_outputs(self) -> None:
        self._outputs, self._output_ids, self._output_bounds = (
            {(): 0},
            array("i"),
            array("q", [0, 0]),
        )
        self._forget_arcs([])
