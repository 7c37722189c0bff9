"""Encode texts as token ids using a pretrained tokenizer file."""

import itertools
import json
import os
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_TYPE = np.dtype("<u4")

_BLOCK_BYTES = 1 << 24
_WORDS_PER_CALL = 64
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file; by default `byte_bpe_50k.json` in the folder `TOKENIZER_DIR`."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text(encoding="utf-8")


class Encoder:
    """A faster encoder that produces the same ids as the tokenizer with `add_special_tokens=False`.

    A byte-level tokenizer never merges across a space that follows a word, so each block of texts is
    split at those spaces and each distinct word is tokenized once. Other tokenizers fall back to
    encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        self._token_bytes = _token_bytes(config) if _splits_at_spaces(config) else None

    def encode_all[Key](
        self, texts: Iterable[tuple[Key, str]]
    ) -> Iterator[tuple[Key, np.ndarray]]:
        """Yield each key with the token ids of its text, in input order."""
        if self._token_bytes is None:
            yield from ((key, self._encode(text)) for key, text in texts)
            return
        keys, block, end_offsets = [], bytearray(), []
        for key, text in texts:
            block += text.encode()
            keys.append(key)
            end_offsets.append(len(block))
            if len(block) >= _BLOCK_BYTES:
                yield from zip(keys, self._encode_block(block, end_offsets))
                keys, block, end_offsets = [], bytearray(), []
        yield from zip(keys, self._encode_block(block, end_offsets))

    def _encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_TYPE,
        )

    def _encode_block(
        self, block: bytearray, end_offsets: Sequence[int]
    ) -> Iterator[np.ndarray]:
        words, text_offsets = _dictionary_encode_words(block, end_offsets)
        ids_by_word = self._encode_words(words.dictionary)
        for start, end in itertools.pairwise(text_offsets):
            yield ids_by_word.take(words.indices[start:end]).flatten().to_numpy()

    def _encode_words(self, words: pa.LargeStringArray) -> pa.Array:
        """Tokenize words in batches, then use token byte lengths to map the ids back to each word."""
        _, offsets_buffer, data_buffer = words.buffers()
        joined = data_buffer.to_pybytes()
        offsets = np.frombuffer(offsets_buffer, np.int64, len(words) + 1)
        is_batch_boundary = ~_safe_split_mask(joined)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = is_batch_boundary[-1] = True
        batches = (
            self._encode(joined[start:end].decode())
            for start, end in itertools.pairwise(offsets[is_batch_boundary])
        )
        ids = np.concatenate([np.empty(0, TOKEN_TYPE), *batches])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right"), ids
        )


def _dictionary_encode_words(
    block: bytearray, end_offsets: Sequence[int]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the block's dictionary-encoded words and the word offsets of its text boundaries."""
    is_boundary = _safe_split_mask(block)
    is_boundary[[0, *end_offsets]] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(block)
    )
    # Arrow's default allocator would retain the large hash table's memory for the life of the worker.
    return pc.dictionary_encode(
        words, memory_pool=pa.system_memory_pool()
    ), np.searchsorted(offsets, [0, *end_offsets])


def _safe_split_mask(utf8: bytes | bytearray) -> np.ndarray:
    """Return a mask of the byte offsets that hold a space guaranteed not to follow whitespace."""
    data = np.frombuffer(utf8, np.uint8)
    mask = np.zeros(len(utf8) + 1, bool)
    mask[2:-1] = (data[2:] == ord(" ")) & (data[1:-1] > ord(" "))
    for byte in _WIDE_SPACE_BYTES:
        mask[2:-1] &= data[:-2] != byte
    return mask


def _token_bytes(config: dict) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. A byte-level vocabulary has one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        added_token["id"]: len(added_token["content"].encode())
        for added_token in config["added_tokens"]
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _splits_at_spaces(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(
            config.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            model.get(affix)
            for affix in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )
