"""Byte-level BPE encoding and decoding of whole documents. Neither requires a shuffle."""

import base64
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokecast.llm.characters import character_classes, code_points
from spokecast.llm.runtime import (
    to_list_array,
    cast_to_long,
    offsets,
    split_batches_by_size,
    sanitize_text,
)
from spokecast.llm.transducer import Transducer
from spokecast.session import distribute_library

# Pre-tokenization pattern: each match is a piece that is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_WHITESPACE = 1
_IDS_PER_STEP = 2**14


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by token id. Unused ids map to empty bytes."""

    tokens: tuple[bytes, ...]

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file with one base64 token and its rank per line.

        The file only needs to be accessible from the driver.
        """
        with open(path, "rb") as rank_file:
            tokens_by_id = {
                int(rank): base64.b64decode(token)
                for token, rank in map(bytes.split, rank_file)
            }
        return cls(
            tuple(tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 1))
        )

    @property
    def ranks(self) -> dict[bytes, int]:
        """Mapping from token bytes to token id."""
        return {token: rank for rank, token in enumerate(self.tokens) if token}


class IncrementalUtf8Decoder:
    """Streaming UTF-8 decoder for chunks that may end in the middle of a character.

    Tracks the buffered bytes of an incomplete character and the number of bytes still needed. Invalid
    UTF-8 decodes to U+FFFD, regardless of chunk boundaries.
    """

    def __init__(self):
        self._held = b""
        self._needed = 0

    def feed(self, data: bytes) -> str:
        """Consume ``data`` and return the characters it completes."""
        pending = self._held + data
        num_incomplete = len(self._held)
        # UTF-8 resynchronises within three bytes, so only the last three determine the next state.
        for byte in data[-3:]:
            if 0xC2 <= byte <= 0xF4:
                num_incomplete, self._needed = 1, 1 + (byte >= 0xE0) + (byte >= 0xF0)
            elif 0x80 <= byte <= 0xBF and self._needed > 1:
                num_incomplete, self._needed = num_incomplete + 1, self._needed - 1
            else:
                num_incomplete, self._needed = 0, 0
        num_complete = len(pending) - num_incomplete
        self._held = pending[num_complete:]
        return pending[:num_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer and reset the state. An incomplete character decodes to U+FFFD."""
        remaining, self._held, self._needed = self._held, b"", 0
        return remaining.decode(errors="replace")


class Decoder:
    """Decodes token ids to text. Null or unknown ids decode to U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        token_bytes = [
            token or "\ufffd".encode() for token in (*vocabulary.tokens, b"")
        ]
        self._spellings = pa.array(token_bytes, pa.binary())

    def stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the text completed by each chunk of token ids, then flush any remainder."""
        utf8_decoder = IncrementalUtf8Decoder()
        unknown_id = len(self._spellings) - 1
        for chunk in chunks:
            ids = np.asarray(chunk, np.int64)
            token_bytes = self._spellings.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
            yield utf8_decoder.feed(_bytes_and_offsets(token_bytes)[0].tobytes())
        yield utf8_decoder.finish()

    def decode(self, ids: Sequence[int]) -> str:
        """Decode a complete sequence of token ids."""
        return "".join(
            self.stream(
                ids[i : i + _IDS_PER_STEP] for i in range(0, len(ids), _IDS_PER_STEP)
            )
        )


def encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    carry: Sequence[str] = (),
    decode: bool = False,
) -> DataFrame:
    """Tokenize ``text`` without special tokens and return ``doc_id``, the ``carry`` columns and ``token_ids``.

    Each input row produces one output row, including duplicates and rows with a null id. Null or empty
    text produces no tokens. Texts are never truncated, other columns are ignored, and empty input
    returns no rows. If ``decode`` is true, the result also includes the ``text`` column that
    ``decode_documents`` would add, without needing a second Python worker per task.
    """
    distribute_library(docs_df.sparkSession)
    input_df = docs_df.select(cast_to_long("doc_id"), *carry, sanitize_text())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = transducer_of(vocabulary)
        for batch in split_batches_by_size(batches, "text"):
            ids = encode_texts(batch["text"].to_pylist(), transducer)
            yield batch.drop_columns(["text"]).append_column("token_ids", ids)

    schema = _with_field(input_df.drop("text").schema, "token_ids array<int>")
    if decode:
        return input_df.mapInArrow(
            lambda batches: _decode_batches(vocabulary, encode_batches(batches)),
            _with_field(schema, "text string"),
        )
    return input_df.mapInArrow(encode_batches, schema)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, replacing any existing column of that name.

    Null and empty arrays decode to an empty string. Ids that form invalid UTF-8 decode to U+FFFD.
    """
    distribute_library(encoded_df.sparkSession)
    input_df = encoded_df.drop("text").withColumn(
        "token_ids", F.col("token_ids").cast("array<int>")
    )
    return input_df.mapInArrow(
        partial(_decode_batches, vocabulary),
        _with_field(input_df.schema, "text string"),
    )


def _decode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decoder = Decoder(vocabulary)
    for batch in batches:
        ids = pc.list_flatten(batch["token_ids"]).fill_null(-1).to_numpy()
        row_offsets = offsets(
            pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
        )
        texts = [
            decoder.decode(ids[start:end])
            for start, end in zip(row_offsets, row_offsets[1:])
        ]
        yield batch.append_column("text", pa.array(texts, pa.string()))


def encode_texts(texts: list[str], transducer: Transducer) -> pa.ListArray:
    """Return the token ids of each text. Pieces are deduplicated so that each is encoded only once."""
    joined_text = "".join(texts)
    text_offsets = offsets([len(text) for text in texts])
    piece_offsets = np.flatnonzero(
        _find_piece_boundaries(code_points(joined_text), text_offsets)
    )
    data = (joined_text + " ").encode()
    char_byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    buffers = [
        None,
        pa.py_buffer(char_byte_offsets[piece_offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    pieces = pa.Array.from_buffers(
        pa.binary(), len(piece_offsets) - 1, buffers
    ).dictionary_encode()
    ids = to_list_array(
        *transducer.encode(*_bytes_and_offsets(pieces.dictionary))
    ).take(pieces.indices)
    return to_list_array(
        ids.values, ids.offsets.to_numpy()[np.searchsorted(piece_offsets, text_offsets)]
    )


def _find_piece_boundaries(chars: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the ``SPLIT_PATTERN`` match starts in concatenated texts, plus the end position."""
    classes = character_classes(r"\s", r"\p{L}", r"\p{N}").take(chars)
    is_text_start = np.zeros(len(chars) + 1, bool)
    is_text_start[text_offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a space, it prefixes the next piece.
    is_last_whitespace = (
        (classes[:-1] == _WHITESPACE)
        & (classes[1:] != _WHITESPACE)
        & ~is_text_start[1:-1]
    )
    is_boundary[:-2] |= is_last_whitespace
    is_boundary[1:-1] &= ~(is_last_whitespace & (chars[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_boundary[:-1] & (chars == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[chars[matches + offset] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return is_boundary


@lru_cache(maxsize=1)
def transducer_of(vocabulary: Vocabulary) -> Transducer:
    """Return a transducer, cached per Python worker so that later tasks reuse the states already built."""
    return Transducer(vocabulary.ranks)


def _bytes_and_offsets(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, value_offsets, data = values.buffers()
    value_offsets = (
        np.frombuffer(value_offsets, np.int32, len(values) + 1)
        if len(values)
        else np.zeros(1, np.int32)
    )
    return np.frombuffer(data or b"", np.uint8, value_offsets[-1]), value_offsets


def _with_field(schema: StructType, field_ddl: str) -> StructType:
    return StructType([*schema, *StructType.fromDDL(field_ddl)])
