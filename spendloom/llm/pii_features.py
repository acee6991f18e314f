"""Generate candidate PII spans and extract span-level features.

A token is a run of digits and cased letters, or any other single non-whitespace character. A candidate is a bounded
sequence of tokens, separated by at most one space, that contains a *cue*: a digit, a variant of ``@`` or of a dot in
an address, or an honorific. Text without cues therefore only incurs the cost of the cue search.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from spendloom.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from spendloom.llm.semi_crf import FEATURE_BITS, Segments

TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra"
CUE_PATTERN = re.compile(rf"[0-9]+|@|[\[(]at[\])]|\b(?:dot|DOT|{TITLES})\b", re.ASCII)

# Features depend only on text within CONTEXT characters of the candidate.
MAX_TOKENS, MAX_CHARACTERS, CONTEXT = 18, 160, 32

_SPACE, _MARK, _LOWER, _UPPER, _DIGIT = range(5)
_GLUED, _SPACED, _APART = range(3)
_SPELLED_OUT_SYMBOLS = ("at", "dot")
_TEXT_SEPARATOR = "\n" * (CONTEXT + 1)


@dataclass(frozen=True)
class Candidates:
    """Candidate token ``segments`` for a batch of texts. Each one covers ``texts[text][start:stop]``.

    ``until`` is the offset at which an immediately following segment would start.
    """

    segments: Segments
    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    until: np.ndarray


def find_candidates(texts: Sequence[str]) -> Candidates:
    """Return all candidate spans, ordered by start position."""
    # Pad the end with punctuation tokens so that lookahead stays in bounds.
    tokens = _Tokens(_TEXT_SEPARATOR.join(["", *texts, "." * (MAX_TOKENS + 3), ""]))
    cues_before = lengths_to_offsets(tokens.is_cue)
    gaps_before = np.cumsum(tokens.gap == _APART)
    has_cue_ahead = cues_before[MAX_TOKENS:-1] > cues_before[: -MAX_TOKENS - 1]
    window_starts = np.flatnonzero(tokens.can_start[:-MAX_TOKENS] & has_cue_ahead)
    windows = window_starts[:, None] + np.arange(MAX_TOKENS)
    is_candidate = (
        tokens.is_word[windows]
        & (cues_before[windows + 1] > cues_before[window_starts, None])
        & (gaps_before[windows] == gaps_before[window_starts, None])
        & (tokens.stops[windows] - tokens.starts[window_starts, None] <= MAX_CHARACTERS)
    )
    first = window_starts[np.nonzero(is_candidate)[0]]
    last = windows[is_candidate]

    def hash_sequence(symbols: np.ndarray) -> np.ndarray:
        inner_gaps = tokens.gap[windows] * (np.arange(MAX_TOKENS) > 0)
        return np.cumsum(
            _hash_combine(symbols[windows], inner_gaps, np.arange(MAX_TOKENS)), axis=1
        )[is_candidate]

    templates = [
        (hash_sequence(tokens.shape),),
        (hash_sequence(tokens.kind),),
        (hash_sequence(tokens.kind * ~tokens.is_plain_word),),
        *_content_features(tokens, first, last),
        *_boundary_features(tokens, first, last),
    ]
    features = np.column_stack(
        [
            _hash_combine(*parts, i) >> 64 - FEATURE_BITS
            for i, parts in enumerate(templates)
        ]
    )
    # Skip a position at each _APART gap so that the tokens on either side are not adjacent.
    segments = Segments(
        first + gaps_before[first],
        last + gaps_before[last] + 1,
        features.astype(np.int32),
    )

    offsets = lengths_to_offsets(
        [len(text) + len(_TEXT_SEPARATOR) for text in texts]
    ) + len(_TEXT_SEPARATOR)
    text_idx = np.searchsorted(offsets, tokens.starts[first], side="right") - 1
    start = tokens.starts[first] - offsets[text_idx]
    stop = tokens.stops[last] - offsets[text_idx]
    return Candidates(
        segments, text_idx, start, stop, stop + (tokens.gap[last + 1] == _SPACED)
    )


class _Tokens:
    """Per-token attribute arrays for a text, which must begin and end with whitespace."""

    def __init__(self, text: str):
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        classes = _character_classes()[np.minimum(code_points, 0xFFFF)]
        in_word = classes >= _LOWER
        is_symbol = classes == _MARK
        self.starts = np.flatnonzero(is_symbol | in_word & ~np.roll(in_word, 1))
        self.stops = np.flatnonzero(is_symbol | in_word & ~np.roll(in_word, -1)) + 1
        lengths, self.initial, self.is_word = (
            self.stops - self.starts,
            code_points[self.starts],
            in_word[self.starts],
        )
        char_idx = concat_ranges(self.starts, lengths)
        positions = concat_ranges(0, lengths)
        offsets = lengths_to_offsets(lengths)

        distance = self.starts - np.append(0, self.stops[:-1])
        is_spaced = (distance == 1) & np.isin(
            code_points[self.starts - 1], [ord(" "), ord("\N{NO-BREAK SPACE}")]
        )
        self.gap = np.select([distance == 0, is_spaced], [_GLUED, _SPACED], _APART)
        self.can_start = self.is_word | np.isin(self.initial, [ord("+"), ord("(")])
        self.is_cue = np.zeros(len(lengths), bool)
        self.is_cue[
            np.searchsorted(
                self.stops,
                [cue.start() for cue in CUE_PATTERN.finditer(text)],
                side="right",
            )
        ] = True

        self.word = segment_sums(
            _letter_hashes(code_points[char_idx], positions), offsets
        )
        n_lower, n_upper, self.n_digits = (
            segment_sums((classes[char_idx] == char_class).astype(np.int64), offsets)
            for char_class in (_LOWER, _UPPER, _DIGIT)
        )
        self.digits = code_points[classes == _DIGIT] - ord("0")
        # `kind` identifies symbols exactly, but words only by their character classes. `shape` adds a number's length.
        spelled_out_hashes = [
            _letter_hashes(np.array([*map(ord, word)]), np.arange(len(word))).sum()
            for word in _SPELLED_OUT_SYMBOLS
        ]
        self.is_plain_word = self.is_word & ~np.isin(self.word, spelled_out_hashes)
        self.kind = np.where(
            self.is_plain_word,
            _hash_combine(n_lower > 0, n_upper > 0, self.n_digits > 0),
            self.word,
        )
        self.shape = _hash_combine(
            self.kind,
            _bucketize_lengths(lengths) * ((self.n_digits > 0) | (lengths > 20)),
        )
        self.is_number = self.n_digits == lengths
        value = sum(
            (code_points[self.starts + i] - ord("0")) * 10 ** (2 - i) for i in range(3)
        )
        self.exceeds_byte = self.is_number & (
            (lengths > 3) | (lengths == 3) & (value > 255)
        )


def _content_features(
    tokens: _Tokens, first: np.ndarray, last: np.ndarray
) -> list[tuple]:
    """Compute span-level counts and validity checks, which a token-level model could not capture."""

    def sum_over_span(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[last + 1] - prefix_sums[first]

    def count_symbols(characters: str) -> np.ndarray:
        return sum_over_span(np.isin(tokens.initial, [*map(ord, characters)]))

    # The Luhn check doubles every second digit from the end, so keep one prefix sum per parity of the end position.
    digits_before = lengths_to_offsets(tokens.n_digits)
    doubled = sum(np.divmod(2 * tokens.digits, 10))
    parity = np.arange(len(doubled)) % 2
    luhn_sums = np.array(
        [
            lengths_to_offsets(np.where(parity == end, doubled, tokens.digits))
            for end in (0, 1)
        ]
    )
    digit_start = digits_before[first]
    digit_stop = digits_before[last + 1]
    passes_luhn = (
        luhn_sums[digit_stop % 2, digit_stop] - luhn_sums[digit_stop % 2, digit_start]
    ) % 10 == 0

    n_tokens = last - first + 1
    n_digits = np.minimum(digit_stop - digit_start, 24)
    n_numbers = sum_over_span(tokens.is_number)
    n_words = sum_over_span(tokens.is_word & ~tokens.is_number)
    n_spaces = sum_over_span(tokens.gap == _SPACED) - (tokens.gap[first] == _SPACED)
    return [
        (np.zeros_like(first),),
        (n_tokens,),
        (
            _bucketize_lengths(tokens.stops[last] - tokens.starts[first]),
            n_tokens == 1,
            n_words > 0,
        ),
        (n_digits, n_words > 0),
        (n_digits >= 13, n_words > 0, passes_luhn),
        (n_digits, n_words > 0, passes_luhn & (n_digits >= 13), n_numbers),
        (
            n_numbers,
            n_words,
            count_symbols("."),
            sum_over_span(tokens.exceeds_byte) > 0,
        ),
        (n_spaces, count_symbols("@"), count_symbols(":") > 1),
        (
            count_symbols("([") - count_symbols(")]"),
            sum_over_span(tokens.is_word & ~tokens.is_plain_word),
        ),
    ]


def _boundary_features(
    tokens: _Tokens, first: np.ndarray, last: np.ndarray
) -> list[tuple]:
    """Compute features from each candidate's boundary tokens and surrounding context."""

    def look_behind(values: np.ndarray, steps: int) -> np.ndarray:
        distance = tokens.starts[first] - tokens.starts[first - steps]
        return values[first - steps] * (distance > 0) * (distance <= CONTEXT)

    def look_ahead(values: np.ndarray, steps: int) -> np.ndarray:
        return values[last + steps] * (
            tokens.stops[last + steps] - tokens.stops[last] <= CONTEXT
        )

    word = tokens.word
    kind = tokens.kind
    left_gap = tokens.gap[first]
    right_gap = tokens.gap[last + 1]
    words_before = [look_behind(word * tokens.is_word, steps) for steps in (1, 2, 3)]
    previous_word = np.select(
        [word_hash > 0 for word_hash in words_before], words_before
    )
    return [
        (word[first],),
        (word[last],),
        (word[np.minimum(first + 1, last)], kind[first]),
        (word[np.maximum(last - 1, first)], kind[last]),
        (tokens.shape[first], tokens.shape[last], first == last),
        (previous_word, first == last),
        (previous_word, first == last, tokens.shape[first]),
        (left_gap, look_behind(kind, 1) * (left_gap == _GLUED)),
        (
            left_gap,
            look_behind(kind, 1),
            look_behind(tokens.gap, 1),
            look_behind(kind, 2),
            kind[first],
        ),
        (
            right_gap,
            look_ahead(kind, 1) * (right_gap == _GLUED),
            look_ahead(tokens.is_word & (tokens.gap == _GLUED), 2),
        ),
        (
            right_gap,
            look_ahead(kind, 1),
            look_ahead(tokens.gap, 2),
            look_ahead(kind, 2),
            kind[last],
        ),
    ]


@cache
def _character_classes() -> np.ndarray:
    def classify(character: str) -> int:
        checks = {
            _SPACE: character.isspace(),
            _LOWER: character.islower(),
            _UPPER: character.isupper(),
        }
        return (
            _DIGIT
            if "0" <= character <= "9"
            else next(
                (char_class for char_class in checks if checks[char_class]), _MARK
            )
        )

    return np.array(
        [classify(chr(code_point)) for code_point in range(0x10000)], np.uint8
    )


def _letter_hashes(code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return _hash_combine(
        np.where(
            (code_points >= ord("A")) & (code_points <= ord("Z")),
            code_points + 32,
            code_points,
        ),
        positions,
    )


def _bucketize_lengths(lengths: np.ndarray) -> np.ndarray:
    return np.searchsorted([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 14, 16, 20, 64], lengths)


def _hash_combine(*parts: np.ndarray | int) -> np.ndarray:
    hashes = np.ones_like(parts[0], np.uint64)
    for part in parts:
        hashes = (hashes + np.asarray(part).astype(np.uint64)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        hashes ^= hashes >> 29
    return hashes
