"""Tokenization with a ``tokenizers`` vocabulary, cached per distinct word when that gives identical token ids."""

import codecs
import json
import os
import re
import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from adfunnel.llm.arrays import to_binary_array, get_bytes_and_offsets
from adfunnel.llm.tasks import Batches, prepare_session
from adfunnel.llm.words import WordCache, classify_bytes

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_VISIBLE = bytes(
    0x20 < byte < 0x7F or (byte > 0xC1 and byte not in _WHITESPACE_LEAD_BYTES)
    for byte in range(256)
)
_IS_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))

# Byte-level vocabularies map printable bytes to themselves, and all other bytes to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).strip() or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoding:
    """Tokenizer configuration: the JSON ``definition``, the end-of-document token id, and the bytes per token id.

    If ``plain_specials`` is set, special-token strings in the input are encoded as ordinary text.
    """

    definition: str
    end_id: int
    id_bytes: int
    plain_specials: bool = False

    @classmethod
    def from_file(
        cls, path: str, end_id: int, plain_specials: bool = False
    ) -> "Encoding":
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"]
        ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        max_id = max(end_id, *ids, *(token["id"] for token in config["added_tokens"]))
        return cls(definition, end_id, 2 if max_id < 1 << 16 else 4, plain_specials)

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")

    def tokenizer(self, spark: SparkSession) -> Callable[[Batches], Batches]:
        """Return a batch transform that appends ``ids``: the token ids of ``text`` followed by the end id.

        The ids are little-endian bytes, and null text is treated as empty. This is not a UDF because a task with
        two Python operators would keep two Python workers and two caches.
        """
        broadcast = prepare_session(spark).sparkContext.broadcast(self)

        def tokenize(batches: Batches) -> Batches:
            for batch in batches:
                yield batch.append_column(
                    "ids", broadcast.value._encoder(batch["text"])
                )
            pa.default_memory_pool().release_unused()

        return tokenize

    @cached_property
    def _encoder(self) -> "Encoder":
        """Cached on the worker's broadcast value, so the word cache is reused by a stage's tasks and then freed."""
        return Encoder(self)


class Encoder:
    """Batch encoder that produces exactly the same ids as running the tokenizer on each whole text.

    Byte-level BPE never merges across the splits of its pre-tokenizer regex. Texts are therefore split where that
    regex is guaranteed to split, and only uncached pieces are tokenized. Other tokenizers receive whole texts.
    """

    def __init__(self, encoding: Encoding):
        self._encoding = encoding
        self._tokenizer = Tokenizer.from_str(encoding.definition)
        self._tokenizer.encode_special_tokens = encoding.plain_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(encoding.definition)
        self._splits_words = _splits_words(config)
        self._specials = [
            re.compile(re.escape(token["content"].encode()))
            for token in config["added_tokens"]
        ]
        self._memo = WordCache(self._tokenize)

    def __call__(self, texts: pa.Array) -> pa.BinaryArray:
        data, text_offsets = get_bytes_and_offsets(texts)
        split_points = (
            self._safe_cuts(data, text_offsets)
            if self._splits_words
            else np.unique(text_offsets)
        )
        encoded, piece_offsets = get_bytes_and_offsets(
            self._memo(to_binary_array(data, split_points))
        )
        token_offsets = (
            piece_offsets[np.searchsorted(split_points, text_offsets)]
            // self._encoding.id_bytes
        )
        ids = np.insert(
            encoded.view(self._encoding.dtype), token_offsets[1:], self._encoding.end_id
        )
        return to_binary_array(ids, token_offsets + np.arange(len(token_offsets)))

    def _safe_cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return safe split offsets: before a word's leading space, after its last ASCII letter, and at line ends."""
        is_visible = classify_bytes(data, _IS_VISIBLE).view(bool)
        is_letter = classify_bytes(data, _IS_LETTER).view(bool)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
        is_split[text_offsets - 1] = False
        is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_split[1:-1] |= is_visible[:-1] & (data[1:] == ord("\n"))
        for match in chain.from_iterable(
            pattern.finditer(data) for pattern in self._specials
        ):
            is_split[max(match.start() - 1, 0) : match.end()] = False
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _tokenize(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Tokenize each piece. A run of letters is one pre-token, so it takes a fast path directly to the model."""
        ids = array("I")
        offsets = [0]
        tokenize_word = self._tokenizer.model.tokenize
        for piece in pieces.to_numpy(zero_copy_only=False):
            text = piece.decode(errors="replace")
            if self._splits_words and text.removeprefix(" ").isalpha():
                ids.extend(
                    [
                        token.id
                        for token in tokenize_word(
                            codecs.charmap_decode(piece, "strict", _BYTE_ALPHABET)[0]
                        )
                    ]
                )
            else:
                ids.extend(self._tokenizer.encode(text, add_special_tokens=False).ids)
            offsets.append(len(ids))
        return to_binary_array(
            np.asarray(ids).astype(self._encoding.dtype), np.array(offsets)
        )


def _splits_words(config: dict) -> bool:
    """Return whether the only preprocessing is the byte-level regex and literal special-token matching."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
