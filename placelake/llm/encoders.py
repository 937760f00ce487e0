"""Shared helpers for the token operators: tokenizer file loading and encoding with a per-word cache."""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from placelake.llm.batches import binary_array, flat_bytes, list_array, list_offsets
from placelake.sources.files import open_filesystem

ID_LISTS = pa.list_(pa.int32())
_CACHE_BYTES = 32 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def read_file(path: str) -> bytes:
    filesystem, fs_path = open_filesystem(path)
    with filesystem.open_input_stream(fs_path) as stream:
        return stream.read()


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets in UTF-8 texts where the byte-level split pattern ends a match regardless of context.

    These are text boundaries, a space or line feed after non-whitespace, and a comma or full stop after a lowercase
    ASCII letter. Non-ASCII whitespace is a two-byte sequence with lead byte C2, or a three-byte one with E1, E2 or E3.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    byte = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    after_non_whitespace = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    after_lowercase = (prev1 >= ord("a")) & (prev1 <= ord("z"))
    is_whitespace = (byte == ord(" ")) | (byte == ord("\n"))
    is_punctuation = (byte == ord(",")) | (byte == ord("."))
    is_start = after_non_whitespace & is_whitespace | after_lowercase & is_punctuation
    is_start[offsets] = True
    return np.flatnonzero(is_start)


class WordCache:
    """Encodes texts word by word with ``encode_words``, caching up to 32 MiB of words and their token ids.

    As part of a broadcast value it lives as long as the Python worker, so later tasks start with a warm cache.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.ListArray]):
        self._encode_words = encode_words
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array([], ID_LISTS)

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        encoded = [
            self._encode_words(list(words))
            for words in batched(misses.cast(pa.string()).to_pylist(), 4096)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flat_bytes(texts)
        starts = _word_starts(data, offsets)
        words = binary_array(data, starts).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return list_array(
            ids.flatten(), list_offsets(ids)[np.searchsorted(starts, offsets)]
        )


class LibraryEncoder:
    """A serialisable encoder loaded from a ``tokenizers`` file. It does not add special tokens, truncate or pad.

    ``splits_locally`` indicates a plain byte-level tokenizer: it does not modify the text, and its split pattern has
    no lookbehind and at most ``lookahead`` characters of lookahead. Only then is it safe to encode a text in chunks.
    """

    def __init__(self, path: str):
        config = json.loads(read_file(path)) | dict.fromkeys(
            ("truncation", "padding", "post_processor")
        )
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        self._json = json.dumps(config)
        self.lookahead = len("'ll") + max(
            (len(token["content"]) for token in added_tokens), default=0
        )
        splits_by_pattern = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        alters_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
        added_tokens_need_context = any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s,.]", token["content"])
            for token in added_tokens
        )
        dropout = config["model"].get("dropout")
        self.splits_locally = splits_by_pattern and not (
            alters_text or added_tokens_need_context or dropout
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Avoid CPU oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._json)

    @cached_property
    def highest_id(self) -> int:
        return max(self.tokenizer.get_vocab().values())

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_each)

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], ID_LISTS)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids that the ``tokenizers`` library produces for each full text."""
        return (
            self._cache.encode(texts)
            if self.splits_locally
            else self._encode_each(texts.to_pylist())
        )
