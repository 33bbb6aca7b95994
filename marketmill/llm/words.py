"""Split batches of texts into words and characters, represented as flat NumPy arrays."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketmill.llm.batches import bytes_of, binary_array_from_offsets

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text `i` consists of the `vocabulary` entries at `ids[offsets[i]:offsets[i + 1]]`."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def is_blank(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> Words:
    data, offsets = bytes_of(texts)
    in_word = ~is_blank(data)
    after_boundary = np.append(True, ~in_word)
    after_boundary[offsets] = True
    is_start = in_word & after_boundary[:-1]
    word_bytes = data[in_word]
    encoded = binary_array_from_offsets(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    ).dictionary_encode()
    return Words(
        encoded.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_start), offsets),
        encoded.dictionary,
    )


def map_characters(
    texts: pa.Array, map_fn: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mapped value of every character and the text offsets. `map_fn` runs once per distinct character."""
    code_points = np.frombuffer(
        str(bytes_of(texts)[0], "utf-8").encode("utf-32-le"), np.int32
    )
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    lookup[code_points] = 1
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = [
        map_fn(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup[code_points], np.append(
        0, np.cumsum(pc.utf8_length(texts).to_numpy())
    )
