"""Encode the same text with both a byte-level and a SentencePiece tokenizer."""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spokecast.llm.runtime import to_list_array, offsets

# The pre-tokenisation regex that byte-level tokenizers use to split a text before applying merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Unicode is still adding letters and digits outside these blocks, so two regex engines may disagree there.
_UNSAFE_CHAR_PATTERN = re.compile(
    r"[^\x00-\u07ff\u2000-\u2bff\u3000-\u30ff\u4e00-\u9fa5\uff00-\uffff\U0001f300-\U0001faff]"
)
# tiktoken's rank-based merging can take quadratic time in the length of a word.
_MAX_TIKTOKEN_LENGTH = 50_000


class TokenBatch(NamedTuple):
    """The concatenated tokens of several texts: token ``ids``, end byte offsets (``ends``) and per-text ``counts``."""

    ids: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class _ByteLevelEncoder:
    """Encoder that matches the ``tokenizers`` library, using the faster ``tiktoken`` whenever it gives the same ids."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Printable bytes map to themselves; the rest map to code points starting at U+0100.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable)), start=256)
        )
        tokens = (
            self._tokenizer.id_to_token(id_) or ""
            for id_ in range(self._tokenizer.get_vocab_size())
        )
        self.spellings = [
            token.translate(unicode_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]
        self._by_rank = self._rank_encoding(json.loads(self._tokenizer.to_str()))

    def encode(self, text: str) -> Sequence[int]:
        if (
            self._by_rank
            and len(text) <= _MAX_TIKTOKEN_LENGTH
            and (text.isascii() or not _UNSAFE_CHAR_PATTERN.search(text))
        ):
            return self._by_rank.encode_to_numpy(f" {text}", disallowed_special=())
        return self._tokenizer.encode(f" {text}", add_special_tokens=False).ids

    def _rank_encoding(self, config: dict) -> tiktoken.Encoding | None:
        """Build an equivalent ``tiktoken`` encoding, or return None if the tokenizer is incompatible.

        The tokenizer must split on ``_PRETOKENIZE_PATTERN``, and its ids must be the bytes followed by the merges.
        """
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        merge_ids = [
            model["vocab"].get("".join(pair)) for pair in model.get("merges", ())
        ]
        is_standard = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not config["normalizer"]
        )
        if not (
            is_standard
            and merge_ids
            and merge_ids == list(range(256, 256 + len(merge_ids)))
        ):
            return None
        ranks = {
            token_bytes: id_
            for id_, token_bytes in enumerate(self.spellings[: 256 + len(merge_ids)])
        }
        # encode_to_numpy requires at least one special token; this placeholder is never allowed to match.
        return tiktoken.Encoding(
            "bytes",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={"<|-|>": len(ranks)},
        )


class _SentencePieceEncoder:
    """Encoder for a SentencePiece model, which adds the leading space itself."""

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        self.spellings = [
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(id_)
                else piece.replace("▁", " ").encode()
            )
            for id_, piece in enumerate(
                map(self._model.id_to_piece, range(len(self._model)))
            )
        ]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


@dataclass(frozen=True)
class TokenizerPair:
    """Tokenizer A, serialised as ``tokenizers`` JSON, and tokenizer B, a serialised SentencePiece model."""

    byte_level: str
    sentence_piece: bytes

    @classmethod
    def from_files(
        cls, byte_level_path: str, sentence_piece_path: str
    ) -> "TokenizerPair":
        """Load both files. Their contents are shipped to the executors, which need no local copies."""
        return cls(
            Path(byte_level_path).read_text(encoding="utf-8"),
            Path(sentence_piece_path).read_bytes(),
        )

    def encode(self, texts: list[str]) -> tuple[TokenBatch, TokenBatch]:
        """Encode each text, prefixed with a space, with A and B. Special token strings are treated as plain text.

        A text has no tokens if it is empty, or if it does not round-trip byte for byte through both tokenizers.
        """
        expected, is_valid, encoded = (
            pa.array([f" {text}".encode() for text in texts]),
            list(map(bool, texts)),
            [],
        )
        for encoder, vocab_bytes in zip(self._sides, self._spellings):
            ids_per_text = [
                np.array(encoder.encode(text), self.id_type) for text in texts
            ]
            ids, counts = np.concatenate(ids_per_text), np.fromiter(
                map(len, ids_per_text), np.int64
            )
            token_bytes = vocab_bytes.take(ids)
            is_valid &= np.asarray(
                pc.equal(
                    pc.binary_join(to_list_array(token_bytes, offsets(counts)), b""),
                    expected,
                )
            )
            encoded.append((ids, pc.binary_length(token_bytes).to_numpy(), counts))

        def filter_valid(
            ids: np.ndarray, sizes: np.ndarray, counts: np.ndarray
        ) -> TokenBatch:
            token_mask = np.repeat(is_valid, counts)
            return TokenBatch(
                ids[token_mask],
                np.cumsum(sizes[token_mask], dtype=np.uint32),
                counts * is_valid,
            )

        return filter_valid(*encoded[0]), filter_valid(*encoded[1])

    @cached_property
    def id_type(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(max(map(len, self._spellings)))

    @cached_property
    def _sides(self) -> tuple[_ByteLevelEncoder, _SentencePieceEncoder]:
        return _ByteLevelEncoder(self.byte_level), _SentencePieceEncoder(
            self.sentence_piece
        )

    @cached_property
    def _spellings(self) -> list[pa.Array]:
        return [pa.array(encoder.spellings) for encoder in self._sides]

    def __reduce__(self):
        return TokenizerPair, (self.byte_level, self.sentence_piece)
