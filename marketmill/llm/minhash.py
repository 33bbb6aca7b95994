"""Shingle sets, their b-bit MinHash signatures, and the pigeonhole index over signatures."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from marketmill.llm.batches import (
    bytes_of,
    binary_array_from_offsets,
    hash_values,
    run_starts,
    struct_of,
)
from marketmill.llm.words import split_words

SYMBOL = np.dtype("<u2")
CHUNK_ERRORS = 1


@dataclass(frozen=True)
class MinHashConfig:
    """Parameters for near-duplicate detection.

    Two texts are near duplicates if their `words`-word shingle sets have at least `percent`% Jaccard similarity.
    A signature has `symbols` 16-bit MinHash values. For a pair exactly at the threshold, the Hamming distance
    exceeds `radius` with probability at most `miss_rate`; this drops sharply for more similar pairs.
    """

    words: int = 5
    percent: int = 80
    symbols: int = 96
    miss_rate: float = 1e-5

    def __post_init__(self):
        if (
            self.words < 1
            or not 0 < self.percent <= 100
            or min(map(len, self.chunks())) <= CHUNK_ERRORS
        ):
            raise ValueError(
                f"{self.symbols} symbols cannot index {self.words}-word shingles at {self.percent}%"
            )

    @property
    def radius(self) -> int:
        """The maximum Hamming distance allowed between the signatures of near duplicates."""
        n, threshold = self.symbols, self.percent / 100
        binomial_pmf = (
            math.comb(n, k) * (1 - threshold) ** k * threshold ** (n - k)
            for k in range(n + 1)
        )
        return sum(cdf < 1 - self.miss_rate for cdf in accumulate(binomial_pmf))

    def chunks(self) -> list[list[int]]:
        """Split positions so that signatures within `radius` have a chunk with at most CHUNK_ERRORS mismatches."""
        return [
            chunk.tolist()
            for chunk in np.array_split(
                range(self.symbols), self.radius // (CHUNK_ERRORS + 1) + 1
            )
        ]

    def index_keys(self) -> list[tuple[int, ...]]:
        """Return every subset of each chunk that omits CHUNK_ERRORS positions.

        Signatures within `radius` match exactly on at least one of these keys.
        """
        return [
            positions
            for chunk in self.chunks()
            for positions in combinations(chunk, len(chunk) - CHUNK_ERRORS)
        ]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, with per-text offsets.

    ASCII letters are lower-cased. A text with fewer than `width` words has one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_values(words.vocabulary)[words.ids]
    hashes = np.zeros(len(word_hashes), np.uint64)
    remaining_words = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(
        len(word_hashes)
    )
    for step in range(min(width, len(word_hashes))):
        length = len(word_hashes) - step
        hashes[:length] = np.where(
            remaining_words[:length] > step,
            _splitmix64_finalise(hashes[:length] + word_hashes[step:]),
            hashes[:length],
        )
    sets = [hashes[:0]]
    for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        shingles = np.sort(hashes[start : max(stop - width + 1, min(start + 1, stop))])
        sets.append(shingles[run_starts(shingles)])
    return np.concatenate(sets), np.cumsum([len(shingles) for shingles in sets])


def packed_sets(texts: pa.Array, width: int) -> pa.Array:
    return binary_array_from_offsets(*shingle_sets(texts, width)).cast(pa.binary())


def sketches(texts: pa.Array, similarity: MinHashConfig) -> pa.StructArray:
    """Compute each text's `n_shingles`, a 128-bit `fingerprint` of its shingle set, and its MinHash `signature`."""
    shingles, offsets = shingle_sets(texts, similarity.words)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(texts), similarity.symbols), SYMBOL)
    permuted = np.empty_like(shingles)
    for position, multiplier in enumerate(
        _splitmix64_finalise(np.arange(1, similarity.symbols + 1, dtype=np.uint64)) | 1
    ):
        min_hashes = np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), offsets[nonempty_rows]
        )
        signatures[nonempty_rows, position] = (min_hashes >> 8).astype(SYMBOL)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:stop])
        for start, stop in zip(offsets[:-1], offsets[1:])
    ]
    return struct_of(
        {
            "n_shingles": np.diff(offsets),
            "fingerprint": pa.array(digests, pa.binary()),
            "signature": binary_array_from_offsets(
                signatures.ravel(), np.arange(len(texts) + 1) * similarity.symbols
            ).cast(pa.binary()),
        }
    )


def bucket_keys(signatures: pa.Array, similarity: MinHashConfig) -> pa.ListArray:
    """Hash each signature to one 64-bit bucket per index key."""
    symbols = _signature_matrix(signatures).T.astype(np.uint64)
    keys = []
    for key_index, positions in enumerate(similarity.index_keys()):
        key = np.full(len(signatures), key_index << 32, np.uint64)
        for position in positions:
            key = _splitmix64_finalise(key + symbols[position])
        keys.append(key.view(np.int64))
    return pa.FixedSizeListArray.from_arrays(
        np.column_stack(keys).ravel(), len(keys)
    ).cast(pa.list_(pa.int64()))


def hamming_test(signatures: pa.Array, similarity: MinHashConfig) -> Callable:
    """Build a predicate that checks whether pairs of signatures are within the Hamming radius."""
    symbols = _signature_matrix(signatures)
    radius = similarity.radius
    return (
        lambda left, right: np.count_nonzero(symbols[left] != symbols[right], axis=1)
        <= radius
    )


def jaccard_test(sets: pa.Array, similarity: MinHashConfig) -> Callable:
    """Build a predicate that checks whether the exact Jaccard similarity of shingle sets meets the threshold.

    Pairs are expected in consecutive runs that share the same left set.
    """
    data, offsets = bytes_of(sets)
    shingles = data.copy().view(np.uint64)
    offsets = offsets // 8
    sizes = np.diff(offsets)
    shingles_by_row = np.split(shingles, offsets[1:-1])

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection_sizes = np.zeros(len(left), np.int64)
        min_sizes = np.minimum(sizes[left], sizes[right])
        max_sizes = np.maximum(sizes[left], sizes[right])
        candidates = np.flatnonzero(100 * min_sizes >= similarity.percent * max_sizes)
        for run in np.split(candidates, np.flatnonzero(run_starts(left[candidates])))[
            1:
        ]:
            left_shingles = shingles_by_row[left[run[0]]]
            right_shingles = np.concatenate(
                [shingles_by_row[row] for row in right[run]]
            )
            is_shared = (
                left_shingles.take(
                    np.searchsorted(left_shingles, right_shingles), mode="clip"
                )
                == right_shingles
            )
            intersection_sizes[run] = np.add.reduceat(
                is_shared, np.cumsum(sizes[right[run]]) - sizes[right[run]]
            )
        return 100 * intersection_sizes >= similarity.percent * (
            min_sizes + max_sizes - intersection_sizes
        )

    return meets_threshold


def _signature_matrix(signatures: pa.Array) -> np.ndarray:
    return bytes_of(signatures)[0].view(SYMBOL).reshape(len(signatures), -1)


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
