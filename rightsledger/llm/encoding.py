"""Tokenizer loading and bulk text encoding."""

import json
import os
import string
from array import array
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rightsledger.llm.text_arrays import as_bytes, is_space, split_before

# Preprocessing config of lowercasing word-level BPE tokenizers, as serialized in their files.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
# Added tokens, such as <|endoftext|>, must not be split.
_ADDED_TOKEN_CHARS = "<|/>"
_PUNCTUATION = [
    ord(char) for char in string.punctuation if char not in _ADDED_TOKEN_CHARS
]
_IS_PUNCTUATION = np.isin(np.arange(256), _PUNCTUATION)


class TokenBatch(NamedTuple):
    """Concatenated tokens for a batch of texts. Text ``t`` spans ``bounds[t]:bounds[t + 1]``."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file as bytes to ship with tasks, so executors need no local copy.

    A bare filename is resolved against the ``TOKENIZER_DIR`` environment variable.
    """
    directory = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(directory, path).read_bytes()


def load_tokenizer(tokenizer_json: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_per_word_encoding(tokenizer_json: bytes) -> bool:
    """Return whether encoding each word separately is known to match encoding the full text."""
    config = json.loads(tokenizer_json)
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(
            token[0] == "<" and token.strip(_ADDED_TOKEN_CHARS).isalnum()
            for token in added_tokens
        )
    )


def is_byte_level_bpe(tokenizer_json: bytes) -> bool:
    """Check for a plain byte-level BPE: tokens preserve every byte and respect word boundaries."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}

    def is_split_safe(token: dict) -> bool:
        has_boundary = _byte_word_starts(
            np.frombuffer(token["content"].encode(), np.uint8)
        ).any()
        return not (
            has_boundary or token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    return (
        not config["normalizer"]
        and (pre_tokenizer.get("type"), model.get("type", "BPE"))
        == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(map(is_split_safe, config["added_tokens"]))
    )


class PartEncoder(dict[bytes, bytes]):
    """Encode batches of text into 32-bit token ids without adding special tokens.

    Caches the ids of up to ``memory`` short text parts and tokenizes on a cache miss. This base
    class treats each text as one part; subclasses split wherever their tokenizer allows it.
    """

    def __init__(self, tokenizer_json: bytes, memory: int = 600_000):
        self.tokenizer = load_tokenizer(tokenizer_json)
        self.memory = memory
        self.merge = self.tokenizer.model.tokenize

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        data, bounds = as_bytes(texts)
        parts, first_part = split_before(data, bounds, self._part_starts(data))
        encoded_parts = list(
            map(self.__getitem__, parts.dictionary.to_numpy(zero_copy_only=False))
        )
        ids, part_bounds = as_bytes(
            pa.array(encoded_parts, pa.large_binary()).take(parts.indices)
        )
        return ids.view(np.uint32), part_bounds[first_part] // 4

    def encode_with_offsets(self, texts: pa.Array) -> TokenBatch:
        """Encode one or more texts, including each token's code point offsets within its text."""
        results = []
        for text in texts.to_pylist():
            encoding = self.tokenizer.encode(text, add_special_tokens=False)
            offsets = np.array(encoding.offsets, np.int32).reshape(-1, 2)
            results.append((np.array(encoding.ids, np.int32), *offsets.T))
        bounds = np.cumsum([0, *(len(ids) for ids, _, _ in results)])
        return TokenBatch(*map(np.concatenate, zip(*results)), bounds)

    def __missing__(self, part: bytes) -> bytes:
        encoded = self._encode_part(part)
        if len(part) <= 32:
            if len(self) >= self.memory:
                self.clear()
            self[part] = encoded
        return encoded

    def _part_starts(self, data: np.ndarray) -> np.ndarray:
        return np.zeros(len(data), bool)

    def _encode_part(self, part: bytes) -> bytes:
        ids = self.tokenizer.encode(part.decode(), add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _merged(self, pre_token: str) -> bytes:
        return array("I", [token.id for token in self.merge(pre_token)]).tobytes()


class Encoder(PartEncoder):
    """Encode per word if ``by_word`` is set, which requires :func:`supports_per_word_encoding`."""

    def __init__(self, tokenizer_json: bytes, by_word: bool, memory: int = 600_000):
        super().__init__(tokenizer_json, memory)
        self.by_word = by_word
        if by_word:
            normalize = self.tokenizer.normalizer.normalize_str
            pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
            self.prepared = {
                ord(c): pre_tokenize(normalize(c))[0][0] for c in _LATIN_LETTERS
            }

    def _part_starts(self, data: np.ndarray) -> np.ndarray:
        return _word_starts(data) if self.by_word else super()._part_starts(data)

    def _encode_part(self, part: bytes) -> bytes:
        if not (self.by_word and _is_latin_word(word := part.lstrip().decode())):
            return super()._encode_part(part)
        if (normalized := f" {word.lower()}".encode()) != part:
            return self[normalized]
        # A Latin word is one pre-token, preprocessed per character, so it only needs BPE merges.
        return self._merged(word if word.isascii() else word.translate(self.prepared))


class ByteEncoder(PartEncoder):
    """Encoder that derives offsets from token ids alone. Requires :func:`is_byte_level_bpe`."""

    def __init__(self, tokenizer_json: bytes, memory: int = 600_000):
        super().__init__(tokenizer_json, memory)
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.prepared = {ord(c): pre_tokenize(c)[0][0] for c in f" {_LATIN_LETTERS}"}
        vocabulary = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self.tokenizer.get_added_tokens_decoder().items():
            self.n_bytes[token_id] = len(added_token.content.encode())

    def encode_with_offsets(self, texts: pa.Array) -> TokenBatch:
        """Encode with code point offsets. A token with a partial code point spans all of it."""
        data, byte_bounds = as_bytes(texts)
        ids, bounds = self.encode(texts)
        byte_offsets = np.append(0, np.cumsum(self.n_bytes[ids]))
        # Number of code points that start before each byte.
        char_offsets = np.cumsum(np.append(False, data >> 6 != 0b10), dtype=np.int32)
        text_starts = np.repeat(char_offsets[byte_bounds[:-1]], np.diff(bounds))
        starts = char_offsets[byte_offsets[:-1] + 1] - 1
        ends = char_offsets[byte_offsets[1:]]
        return TokenBatch(
            ids.view(np.int32), starts - text_starts, ends - text_starts, bounds
        )

    def _part_starts(self, data: np.ndarray) -> np.ndarray:
        return _byte_word_starts(data)

    def _encode_part(self, part: bytes) -> bytes:
        if _is_latin_word((word := part.decode()).removeprefix(" ")):
            return self._merged(word.translate(self.prepared))
        return super()._encode_part(part)


def _is_latin_word(word: str) -> bool:
    return word.isalpha() and (word.isascii() or max(word) < "\u0100")


def _ends_latin_letter(data: np.ndarray) -> np.ndarray:
    mask = (data | 32) - np.uint8(ord("a")) < 26
    mask[1:] |= (data[:-1] == 0xC3) & (data[1:] | 32 != "÷".encode()[1])
    return mask


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark pre-token boundaries: whitespace, and punctuation that follows a Latin letter."""
    is_start = is_space(data)
    is_start[1:] |= _ends_latin_letter(data)[:-1] & _IS_PUNCTUATION[data[1:]]
    return is_start


def _byte_word_starts(data: np.ndarray) -> np.ndarray:
    """Like :func:`_word_starts`, but keep whitespace runs intact and split words after a tag."""
    is_letter = _ends_latin_letter(data)
    is_visible = is_letter | (data > ord(" ")) & (data <= ord("~"))
    is_start = np.zeros(len(data), bool)
    is_start[1:] = _word_starts(data)[1:] & is_visible[:-1]
    is_start[1:] |= (data[:-1] == ord(">")) & is_letter[1:]
    return is_start
