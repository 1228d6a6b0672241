"""Noisy-channel decoder that normalizes leetspeak, inserted separators and repeated characters.

Each input character has a few candidates: itself, a lookalike letter, or deletion if it repeats
the previous character or splits a word. The channel model scores each candidate, the character
model scores the resulting spelling, and the Viterbi algorithm finds the lowest-cost path.

A vectorized pruning step proves that the best path leaves most characters unchanged, however
their neighbours are decoded. Only the spans around the remaining, ambiguous characters are decoded
one character at a time. The result is identical to decoding the full text.
"""

import re
import sys
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np

from batchlens.llm.batches import lengths_to_offsets, segment_positions, word_spans
from batchlens.llm.character_model import (
    BOUNDARY_SYMBOL,
    N_GRAMS,
    N_SYMBOLS,
    NGRAM_ORDER,
    CharacterModel,
    CharacterBatch,
    symbol_table,
)

# Leetspeak digits and special characters, mapped to the letters they can stand for.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Characters inserted to split a word: space, punctuation, soft hyphen and zero-width characters.
SEPARATORS = " .-_*/~\u00ad\u200b\u200c\u200d\u2060"

# Channel model costs, as negative log probabilities.
_LOOKALIKE_COST = 1.5
_SIGN_WITHIN_WORD_COST = 4.0
_DOUBLED, _STRETCHED = 3.0, 0.3
_SPACED_OUT = 0.5
_SPLIT_BY_SIGN = 3.0
_SPLIT_BY_SPACE = 6.0

_TOKEN_PATTERN = re.compile(
    rf"(?P<word>(?:[^\W_]|[{re.escape(''.join(LOOKALIKES))}])+)|.", re.DOTALL
)
_CACHED_STRETCHES, _LONGEST_CACHED = 100_000, 64
_OTHER, _SEPARATOR, _LETTER, _DIGIT_OR_SIGN = range(4)

# Characters inspected on each side when pruning. Inconclusive cases fall back to the decoder.
_PROOF_WINDOW = 6
_PROOF_BATCH_SIZE = 1 << 14
_ROUNDING_MARGIN = 1e-3

Candidate = tuple[str, float]


class Deobfuscator:
    """Deobfuscates texts using a character model. The output is lowercase."""

    def __init__(self, model: CharacterModel):
        self._model = model
        self._costs = memoryview(model.costs)
        self._symbols = memoryview(symbol_table())
        self._decode_cached = lru_cache(_CACHED_STRETCHES)(self.decode)

    def restore(self, batch: CharacterBatch) -> CharacterBatch:
        starts, ends = self._doubtful_stretches(batch)
        parts, length_deltas, cursor = [], [], 0
        for start, end in zip(starts.tolist(), ends.tolist()):
            decode = (
                self._decode_cached if end - start <= _LONGEST_CACHED else self.decode
            )
            parts += [batch.string[cursor:start], decode(batch.string[start:end])]
            length_deltas.append(len(parts[-1]) - (end - start))
            cursor = end
        offsets = (
            batch.offsets
            + lengths_to_offsets(length_deltas)[np.searchsorted(starts, batch.offsets)]
        )
        return CharacterBatch.joined("".join([*parts, batch.string[cursor:]]), offsets)

    def decode(self, span: str) -> str:
        """Return the Viterbi decoding. States are n-gram contexts and paths are linked lists."""
        costs = self._costs
        n_contexts = N_GRAMS // N_SYMBOLS
        paths = {BOUNDARY_SYMBOL: (0.0, None)}
        for candidates in build_lattice(span + "\n"):
            next_paths = {}
            for char, channel_cost in candidates:
                symbol = self._symbols[ord(char)] if char else None
                for context, (cost, path) in paths.items():
                    cost += channel_cost
                    if char:
                        ngram = context * N_SYMBOLS + symbol
                        cost += costs[ngram]
                        context = (
                            ngram % n_contexts
                            if symbol != BOUNDARY_SYMBOL
                            else BOUNDARY_SYMBOL
                        )
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = cost, (char, path)
            paths = next_paths
        chars, (_, path) = [], paths[BOUNDARY_SYMBOL][1]
        while path:
            char, path = path
            chars.append(char)
        return "".join(reversed(chars))

    def _doubtful_stretches(
        self, batch: CharacterBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of spans whose best decoding may differ from the input.

        Spans are delimited by word boundaries that the best path preserves. The n-gram context
        resets at those boundaries, so each span can be decoded independently.
        """
        classes = _char_class_table()[batch.points]
        is_leet = classes == _DIGIT_OR_SIGN
        deletion_costs = _deletion_costs(batch.points, classes)
        is_ambiguous = is_leet | (deletion_costs > 0)
        # The first pass prunes neighbouring candidates, which tightens the bounds in the second.
        for _ in range(2):
            unresolved = np.flatnonzero(is_ambiguous & ~is_leet)
            for start in range(0, len(unresolved), _PROOF_BATCH_SIZE):
                positions = unresolved[start : start + _PROOF_BATCH_SIZE]
                savings = self._greatest_savings(
                    batch.symbols, is_ambiguous, is_leet, positions
                )
                is_ambiguous[positions] = (
                    savings > deletion_costs[positions] - _ROUNDING_MARGIN
                )
        starts, ends = word_spans(is_ambiguous | (classes == _LETTER), batch.offsets)
        needs_decoding = np.logical_or.reduceat(is_ambiguous, starts)
        return starts[needs_decoding], ends[needs_decoding]

    def _greatest_savings(
        self,
        symbols: np.ndarray,
        is_ambiguous: np.ndarray,
        is_leet: np.ndarray,
        positions: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on the model cost any path saves by deleting each position."""
        left_idx, prefixes, left_complete = _ngram_contexts(
            symbols, is_ambiguous, is_leet, positions, -1
        )
        right_idx, suffixes, right_complete = _ngram_contexts(
            symbols, is_ambiguous, is_leet, positions, 1
        )
        is_bounded = left_complete & right_complete
        n_suffixes = np.bincount(right_idx, minlength=len(positions))
        n_pairs = (n_suffixes * is_bounded)[left_idx]
        position_idx = np.repeat(left_idx, n_pairs)
        context_deleted = np.repeat(prefixes, n_pairs)
        suffixes = suffixes[np.argsort(right_idx, kind="stable")]
        suffixes = suffixes[
            lengths_to_offsets(n_suffixes)[position_idx] + segment_positions(n_pairs)
        ]

        def transition(
            context: np.ndarray, symbol: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            ngram = context * N_SYMBOLS + symbol
            return self._model.costs[ngram], (ngram & N_GRAMS // N_SYMBOLS - 1) * (
                symbol != BOUNDARY_SYMBOL
            )

        savings, context_kept = transition(
            context_deleted, symbols[positions][position_idx]
        )
        for _ in range(NGRAM_ORDER - 1):
            symbol, suffixes = suffixes & N_SYMBOLS - 1, suffixes // N_SYMBOLS
            cost_kept, context_kept = transition(context_kept, symbol)
            cost_deleted, context_deleted = transition(context_deleted, symbol)
            savings += cost_kept - cost_deleted
        max_savings = np.where(is_bounded, -np.inf, np.inf).astype(savings.dtype)
        np.maximum.at(max_savings, position_idx, savings)
        return max_savings


def build_lattice(span: str) -> Iterator[list[Candidate]]:
    """Yield the candidates for each character, with their channel costs."""
    tokens = list(_TOKEN_PATTERN.finditer(span))
    is_single_char = [
        False,
        *(len(token["word"] or "") == 1 for token in tokens),
        False,
    ]
    is_separator = [token[0] in SEPARATORS for token in tokens] + [False]
    is_spacer = [
        sep and is_single_char[i] and is_single_char[i + 2]
        for i, sep in enumerate(is_separator)
    ]
    for i, token in enumerate(tokens):
        if word := token["word"]:
            maybe_obfuscated = (
                any(map(str.isalpha, word)) or is_spacer[i - 1] or is_spacer[i + 1]
            )
            yield from (
                _word_candidates(word)
                if maybe_obfuscated
                else ([(char, 0.0)] for char in word)
            )
        elif is_separator[i]:
            split_cost = _SPLIT_BY_SPACE if token[0] == " " else _SPLIT_BY_SIGN
            yield [(token[0], 0.0), ("", _SPACED_OUT if is_spacer[i] else split_cost)]
        else:
            yield [(token[0], 0.0)]


def _word_candidates(word: str) -> Iterator[list[Candidate]]:
    last_alnum_idx = max(
        (i for i, char in enumerate(word) if char.isalnum()), default=len(word)
    )
    for i, char in enumerate(word):
        is_inner_lookalike = char in LOOKALIKES and i <= last_alnum_idx
        candidates = [(char, _SIGN_WITHIN_WORD_COST if is_inner_lookalike else 0.0)]
        if char in LOOKALIKES:
            candidates += [(letter, _LOOKALIKE_COST) for letter in LOOKALIKES[char]]
        if i and word[i - 1] == char:
            is_elongated = 3 * char in word[max(i - 2, 0) : i + 2]
            candidates.append(("", _STRETCHED if is_elongated else _DOUBLED))
        yield candidates


def _deletion_costs(code_points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return the :func:`build_lattice` deletion cost per letter or separator (0 if not allowed)."""
    costs = np.zeros(len(code_points), np.float32)
    in_word = classes >= _LETTER
    is_single_char = in_word & ~np.roll(in_word, 1) & ~np.roll(in_word, -1)
    idx = np.flatnonzero(classes == _SEPARATOR)
    costs[idx] = np.where(code_points[idx] == ord(" "), _SPLIT_BY_SPACE, _SPLIT_BY_SIGN)
    costs[idx[is_single_char[idx - 1] & is_single_char[idx + 1]]] = _SPACED_OUT
    idx = (
        np.flatnonzero((classes[1:] == _LETTER) & (code_points[1:] == code_points[:-1]))
        + 1
    )
    is_elongated = (code_points[idx - 2] == code_points[idx]) | (
        code_points[idx + 1] == code_points[idx]
    )
    costs[idx] = np.where(is_elongated, _STRETCHED, _DOUBLED)
    return costs


def _ngram_contexts(
    symbols: np.ndarray,
    is_ambiguous: np.ndarray,
    is_leet: np.ndarray,
    positions: np.ndarray,
    step: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Enumerate the possible n-gram contexts on one side of each position.

    Returns each context's index into ``positions``, its symbols packed into an integer (nearest
    symbol in the lowest bits), and a per-position flag for whether the enumeration is complete.
    It is incomplete if it reaches a digit or leetspeak character, or runs past the window.
    """
    position_idx = np.arange(len(positions))
    is_complete = np.ones(len(positions), bool)
    contexts = []
    codes = np.zeros(len(positions), np.int32)
    weights = np.ones(len(positions), np.int32)
    for distance in range(1, _PROOF_WINDOW + 1):
        neighbours = positions[position_idx] + step * distance
        is_complete[position_idx[is_leet[neighbours]]] = False
        symbol = symbols[neighbours]
        deleted = np.flatnonzero(is_ambiguous[neighbours])
        next_codes = codes + weights * symbol
        is_finished = (symbol == BOUNDARY_SYMBOL) | (
            weights == N_SYMBOLS ** (NGRAM_ORDER - 2)
        )
        finished = np.flatnonzero(is_finished)
        partial = np.flatnonzero(~is_finished)
        contexts.append((position_idx[finished], next_codes[finished]))
        position_idx = np.append(position_idx[partial], position_idx[deleted])
        codes = np.append(next_codes[partial], codes[deleted])
        weights = np.append(weights[partial] * N_SYMBOLS, weights[deleted])
    is_complete[position_idx] = False
    return *map(np.concatenate, zip(*contexts)), is_complete


@cache
def _char_class_table() -> np.ndarray:
    chars = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    table = np.full(len(chars), _OTHER, np.uint8)
    table[np.strings.isalnum(chars)] = _DIGIT_OR_SIGN
    table[symbol_table() != BOUNDARY_SYMBOL] = _LETTER
    table[list(map(ord, LOOKALIKES))] = _DIGIT_OR_SIGN
    table[list(map(ord, SEPARATORS))] = _SEPARATOR
    return table
