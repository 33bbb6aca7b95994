"""Cache token ids per distinct word, since words repeat often in natural text and tokenization is slow."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketmill.errors import SourceError
from marketmill.llm.batches import binary_array_from_offsets, hash_values

CACHE_BYTES = 16 << 20
TOKENIZER_SLICE = 2 << 20
ID_LISTS = pa.list_(pa.int32())


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SourceError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name).read_bytes()


class WordCache:
    """Cache of token ids per word, looked up by binary search on word hashes. It is cleared when full."""

    def __init__(self, encode_words: Callable[[list[str]], pa.ListArray]):
        self._encode_words = encode_words
        self._clear()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, word_ends: np.ndarray
    ) -> pa.ListArray:
        """Tokenize the UTF-8 texts delimited by `offsets`. `word_ends` are byte offsets that no token can span."""
        if self._words.nbytes > CACHE_BYTES:
            self._clear()
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[word_ends] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array_from_offsets(data, boundaries).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        token_ids = self._ids.take(cache_indices).take(words.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(np.searchsorted(boundaries, offsets)),
            token_ids.values,
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting cache misses. `words` must be distinct."""
        hashes = hash_values(words)
        sort_order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[sort_order])
        cache_indices = np.empty(len(words), np.int32)
        cache_indices[sort_order] = self._entry_of_hash.take(positions, mode="clip")
        is_miss = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )[sort_order]
        if len(miss_indices := sort_order[is_miss]):
            cache_indices[miss_indices] = len(self._words) + np.arange(
                len(miss_indices)
            )
            new_words = words.take(miss_indices)
            self._ids = pa.concat_arrays(
                [
                    self._ids,
                    self._encode_words(new_words.cast(pa.large_string()).to_pylist()),
                ]
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._hashes = np.insert(
                self._hashes, positions[is_miss], hashes[miss_indices]
            )
            self._entry_of_hash = np.insert(
                self._entry_of_hash, positions[is_miss], cache_indices[miss_indices]
            )
        return cache_indices

    def _clear(self) -> None:
        """Reset the cache to an empty-word sentinel, so every lookup has an entry to compare against."""
        self._words, self._ids = pa.array([b""], pa.large_binary()), pa.array(
            [[]], ID_LISTS
        )
        self._hashes, self._entry_of_hash = hash_values(self._words), np.zeros(
            1, np.int32
        )
