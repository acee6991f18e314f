"""Text encoding with a public tokenizer file: ``.json`` for tokenizers, ``.model`` for sentencepiece.

A corpus consists mostly of repeated words. If a tokenizer is known never to merge across word boundaries, texts are
split there, and the library only encodes fragments that are missing from the worker's cache. This gives the same token
ids as encoding the whole text, at a fraction of the cost. Other tokenizers fall back to encoding whole texts.
"""

import hashlib
import json
import os
from collections.abc import Callable
from functools import cached_property
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from spendloom.llm.arrays import to_list_array, segment_sums
from spendloom.llm.words import (
    binary_array,
    byte_class,
    flat_bytes,
    is_in_class,
    batch_slices,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ENCODE_SLICE_BYTES = 4 << 20
REMEMBERED_BYTES = 40 << 20

LibraryModel = sentencepiece.SentencePieceProcessor | tokenizers.Tokenizer

_PIECE_SPACE = "\u2581"
# Byte-level vocabularies map visible bytes to their Latin-1 characters, and all other bytes to code points from 256 up.
_UNICODE_TO_BYTE = dict(
    enumerate(
        (
            byte
            for byte in range(256)
            if not chr(byte).isprintable() or byte == ord(" ")
        ),
        256,
    )
)

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_SPACE = byte_class(rb"[ \n]")
_STOP = byte_class(rb"[,.]")
_LETTER = byte_class(rb"[A-Za-z]")
_VISIBLE = byte_class(rb"[!-~]")
_CONTINUATION = byte_class(rb"[\x80-\xBF]")
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_BYTES = byte_class(rb"[\x80\x81\x9A\xA0\xC2]")

# Pre-tokenizer and normalizer steps whose output is unaffected by splitting at `word_end_mask` boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]
_SPLIT_SAFE_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
]


class Tokenizer:
    """A tokenizer that is serialized to the executors with its file. It never adds special tokens, truncates or pads.

    ``digest`` identifies the file and the version of the library that reads it.
    """

    # Fraction of the `REMEMBERED_BYTES` cache budget available to one tokenizer.
    _memory_share = 1.0

    def __init__(self, name: str, folder: str | None = None):
        path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, "")) / name
        self._definition = path.read_bytes()
        self._library = "sentencepiece" if path.suffix == ".model" else "tokenizers"
        self._by_words = self._library == "tokenizers" and is_split_safe(
            json.loads(self._definition)
        )
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)
        self.digest = hashlib.sha256(
            self._definition + version(self._library).encode()
        ).hexdigest()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Nulls are treated as empty."""
        ids, fragment_indices, bounds = self._fragments(texts)
        ordered_ids = ids.take(fragment_indices)
        return to_list_array(
            ordered_ids.flatten(), ordered_ids.offsets.to_numpy()[bounds]
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Nulls are treated as empty."""
        ids, fragment_indices, bounds = self._fragments(texts)
        return segment_sums(ids.value_lengths().to_numpy()[fragment_indices], bounds)

    def _fragments(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return the token ids per distinct fragment, the sequence of fragment indices, and each text's bounds in it."""
        data, bounds = flat_bytes(texts)
        split_mask = np.append(
            self._word_ends(data) if self._by_words else np.zeros(len(data), bool), True
        )
        split_mask[bounds] = True
        offsets = np.flatnonzero(split_mask)
        fragments = binary_array(data, offsets).dictionary_encode()
        return (
            self._recall(fragments.dictionary),
            fragments.indices.to_numpy(),
            np.searchsorted(offsets, bounds),
        )

    def _recall(self, fragments: pa.Array) -> pa.ListArray:
        """Look up distinct fragments in the cache and encode the misses, caching them unless the cache is full."""
        match_indices = pc.index_in(self._known, fragments)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        misses = fragments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        decoded_batches = (
            [text.decode(errors="replace") for text in misses[row_slice].to_pylist()]
            for row_slice in batch_slices(misses, 1 << 16)
        )
        ids = pa.concat_arrays(
            [
                self._known_ids,
                *(
                    pa.array(self._encode_all(texts), _TOKEN_IDS_TYPE)
                    for texts in decoded_batches
                ),
            ]
        )
        if (
            self._known.nbytes + self._known_ids.nbytes
            < REMEMBERED_BYTES * self._memory_share
        ):
            self._known, self._known_ids = pa.concat_arrays([self._known, misses]), ids
        return ids.take(cache_indices)

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        return word_end_mask(data)

    def _encode_all(self, texts: list[str]) -> list[list[int]]:
        if self._library == "sentencepiece":
            return self._model.encode(texts)
        return [
            encoded.ids
            for encoded in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    @cached_property
    def _model(self) -> LibraryModel:
        return self._load()

    def _load(self) -> LibraryModel:
        """Load the library's encoder in single-threaded mode, since Spark already uses every core."""
        if self._library == "sentencepiece":
            return sentencepiece.SentencePieceProcessor(
                model_proto=self._definition, num_threads=1
            )
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class ByteMappedTokenizer(Tokenizer):
    """A tokenizer that maps token ids to bytes: a byte-level ``.json``, or a ``.model`` that adds a prefix space.

    Input texts must start with a space, so that both kinds decode to the same bytes. Special token strings are
    encoded as ordinary text.
    """

    # Each worker holds two of these tokenizers, plus their alignment arrays.
    _memory_share = 0.3

    def __init__(self, name: str, folder: str | None = None):
        super().__init__(name, folder)
        if self._library == "sentencepiece":
            self._by_words = _is_split_safe_at_spaces(self._load())

    def __eq__(self, other: object) -> bool:
        return isinstance(other, ByteMappedTokenizer) and other.digest == self.digest

    def __hash__(self) -> int:
        return hash(self.digest)

    @property
    def splits_at_lone_spaces(self) -> bool:
        """Whether splitting a text before any space in :func:`single_space_mask` is known to preserve its token ids."""
        return self._by_words

    @cached_property
    def spellings(self) -> pa.Array:
        """The byte string of each token, indexed by token id."""
        if self._library == "sentencepiece":
            token_bytes = [
                (
                    bytes.fromhex(piece[3:-1])
                    if self._model.is_byte(token_id)
                    else piece.replace(_PIECE_SPACE, " ").encode()
                )
                for token_id, piece in enumerate(_get_vocab_pieces(self._model))
            ]
        else:
            tokens = (
                self._model.id_to_token(token_id) or ""
                for token_id in range(self._model.get_vocab_size())
            )
            token_bytes = [
                token.translate(_UNICODE_TO_BYTE).encode("latin-1", "replace")
                for token in tokens
            ]
        return pa.array(token_bytes, pa.large_binary())

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        return (
            single_space_mask(data)
            if self._library == "sentencepiece"
            else word_end_mask(data)
        )

    def _encode_all(self, texts: list[str]) -> list[list[int]]:
        return super()._encode_all(
            [text[1:] for text in texts] if self._library == "sentencepiece" else texts
        )

    def _load(self) -> LibraryModel:
        model = super()._load()
        if self._library == "tokenizers":
            model.encode_special_tokens = True
        return model


def word_end_mask(data: np.ndarray) -> np.ndarray:
    """Flag bytes that are safe to split before: whitespace after non-whitespace, or a comma or period after a letter."""
    ends_multibyte_char = is_in_class(data, _CONTINUATION) & ~np.roll(
        is_in_class(data, _MULTIBYTE_SPACE_BYTES), 1
    )
    after_visible = np.roll(is_in_class(data, _VISIBLE) | ends_multibyte_char, 1)
    after_letter = np.roll(is_in_class(data, _LETTER), 1)
    return (
        is_in_class(data, _SPACE) & after_visible
        | is_in_class(data, _STOP) & after_letter
    )


def single_space_mask(data: np.ndarray) -> np.ndarray:
    """Flag spaces that end a word and are not followed by another space."""
    is_space = data == ord(" ")
    # Check for the second-to-last byte of sentencepiece's space marker, which merges with a following space.
    may_follow_marker = np.roll(data, 2) == _PIECE_SPACE.encode()[-2]
    return is_space & ~np.roll(is_space, -1) & word_end_mask(data) & ~may_follow_marker


def is_split_safe(definition: dict) -> bool:
    """Return whether a tokenizers file is known to give the same token ids for a text as for its fragments."""

    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return (
            definition[stage].get(sequence_key, [definition[stage]])
            if definition.get(stage)
            else []
        )

    def matches_any(step: dict, allowed_steps: list[dict]) -> bool:
        return any(
            all(step.get(key) == value for key, value in allowed.items())
            for allowed in allowed_steps
        )

    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    added_tokens = definition.get("added_tokens", [])
    return (
        matches_any(splitter, _SPLITTING_STEPS)
        and all(
            matches_any(step, _SPLIT_SAFE_STEPS)
            for step in [*get_steps("normalizer", "normalizers"), *remaining_steps]
        )
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n,.")
            for token in added_tokens
        )
        and not definition["model"].get("dropout")
    )


def _is_split_safe_at_spaces(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Return whether normalization only adds a prefix space, and no piece has a space after a non-space character."""
    probe = " Aﬁ①  e\u0301\u00a0\t\n "
    preserves_text = model.normalize(probe) == f" {probe}".replace(" ", _PIECE_SPACE)
    return preserves_text and not any(
        _PIECE_SPACE in piece.lstrip(_PIECE_SPACE) for piece in _get_vocab_pieces(model)
    )


def _get_vocab_pieces(model: sentencepiece.SentencePieceProcessor) -> list[str]:
    return model.id_to_piece(list(range(model.vocab_size())))
