"""Tokenization of Arrow columns using the `tokenizers` library and a per-task word cache.

Token ids are serialized as binary values of little-endian unsigned 32-bit integers.
"""

import codecs
import json
import re
import struct
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models

from leadlight.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    concat_binary_rows,
    to_list_array,
)
from leadlight.llm.words import is_space, to_ascii_lowercase

ID_BYTES = 4
MAX_DEFINITION_BYTES = 64 << 20
# A task clears its word cache once the estimated size exceeds this limit.
MAX_MEMORY_BYTES = 96 << 20
_BYTES_PER_ENTRY = 130

# Word-level pre-tokenizer pattern: drops whitespace and splits letters from punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
# A run of Latin-1 letters is a single word in both tokenizer families and is already in NFC.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level vocabularies map these unprintable bytes to characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


class _TokenizerFamily(NamedTuple):
    """A tokenizer family's rules for guaranteed token boundaries and plain-word normalization."""

    cuts: Callable[[np.ndarray], np.ndarray]
    normalize: Callable[[str], str]


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a `tokenizers` JSON file so that executors don't need a local copy."""
    if Path(path).stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class TaskTokenizer:
    """Produces the same ids as `tokenizers`, without special tokens, truncation or padding.

    For byte-level and word-level BPE, texts are split at guaranteed token boundaries, and each
    distinct piece is encoded once and cached. Other tokenizers encode each text whole.
    """

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        if isinstance(self._library.model, models.BPE):
            # Disable the built-in cache: it duplicates ours and outlives tasks in reused workers.
            self._library.model._resize_cache(0)
        self._merge = self._library.model.tokenize
        self._family = _detect_tokenizer_family(json.loads(definition))
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode strings or UTF-8 bytes as token ids. Nulls are treated as empty."""
        data, row_offsets = flatten_bytes(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        if self._family and len(data):
            boundaries[:-1] = self._family.cuts(data)
        boundaries[row_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._recall(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        return concat_binary_rows(
            ids.take(pieces.indices), np.searchsorted(boundaries, row_offsets)
        )

    def _recall(self, pieces: list[bytes]) -> pa.BinaryArray:
        if self._known_bytes > MAX_MEMORY_BYTES:
            self._known, self._known_bytes = {}, 0
        encoded = list(map(self._known.get, pieces))
        for i in [i for i, ids in enumerate(encoded) if ids is None]:
            piece = pieces[i]
            ids = self._ids(piece.decode())
            encoded[i] = self._known[piece] = struct.pack(f"<{len(ids)}I", *ids)
            self._known_bytes += _BYTES_PER_ENTRY + len(piece) + ID_BYTES * len(ids)
        return pa.array(encoded, pa.binary())

    def _ids(self, piece: str) -> list[int]:
        """Encode one piece. Plain words go directly to the BPE model, which is over 2x faster."""
        if self._family and _PLAIN_WORD.fullmatch(piece):
            word = self._family.normalize(piece).encode()
            byte_level_word, _ = codecs.charmap_decode(
                word, "strict", _BYTE_LEVEL_ALPHABET
            )
            return [token.id for token in self._merge(byte_level_word)]
        return self._library.encode(piece, add_special_tokens=False).ids


class TaskDecoder:
    """Decodes token ids to the same text as `tokenizers`, including special tokens."""

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        ids = range(max(self._library.get_vocab().values(), default=0) + 1)
        self._spellings = pa.array(map(self._library.id_to_token, ids), pa.string())

    def decode(self, ids: pa.Array) -> pa.StringArray:
        """Decode each row of ids. Nulls are treated as empty, and unknown ids are skipped."""
        data, byte_offsets = flatten_bytes(ids)
        flat_ids = data.view("<u4")
        offsets = byte_offsets // ID_BYTES
        all_known = (
            flat_ids.max(initial=0) < len(self._spellings)
            and not self._spellings.null_count
        )
        if self._library.decoder is None and all_known:
            # Without a decoder, `tokenizers` joins the tokens with spaces.
            return pc.binary_join(
                to_list_array(self._spellings.take(flat_ids), offsets), " "
            )
        rows = to_list_array(flat_ids, offsets).to_pylist()
        return pa.array(
            self._library.decode_batch(rows, skip_special_tokens=False), pa.string()
        )


def _detect_tokenizer_family(definition: dict) -> _TokenizerFamily | None:
    """Return the family, or None if unknown or if dropout or added tokens make splitting unsafe."""
    if definition["model"].get("dropout") or any(
        set(token["content"]) & set(" \t\n\v\f\r.,")
        or token["content"].isalpha()
        or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
        for token in definition["added_tokens"]
    ):
        return None
    pipeline = definition["normalizer"], definition["pre_tokenizer"]
    if pipeline == (None, {**_BYTE_LEVEL, "use_regex": True}):
        return _TokenizerFamily(_byte_level_boundaries, str)
    if pipeline == (
        {"type": "Sequence", "normalizers": _WORD_NORMALIZERS},
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
        },
    ):
        return _TokenizerFamily(
            _word_level_boundaries, lambda word: word.lstrip().lower()
        )
    return None


def _is_punctuation_after_letter(data: np.ndarray) -> np.ndarray:
    is_letter = to_ascii_lowercase(data) - ord("a") < 26
    return np.roll(is_letter, 1) & ((data == ord(".")) | (data == ord(",")))


def _byte_level_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark boundaries before whitespace runs, after lone newlines and at word-ending `.` or `,`."""
    # Lead bytes of one-, two- and three-byte UTF-8 whitespace; other characters also match.
    lead1 = data <= ord(" ")
    lead2 = data == 0xC2
    lead3 = data - 0xE1 < 3
    is_run_start = is_space(data) & ~(
        np.roll(lead1, 1) | np.roll(lead2, 2) | np.roll(lead3, 3)
    )
    is_line_start = np.roll(is_run_start & (data == ord("\n")), 1) & ~(
        lead1 | lead2 | lead3
    )
    return is_run_start | is_line_start | _is_punctuation_after_letter(data)


def _word_level_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark boundaries before every whitespace byte and at word-ending `.` or `,`."""
    return is_space(data) | _is_punctuation_after_letter(data)
