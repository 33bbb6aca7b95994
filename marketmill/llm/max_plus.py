"""Viterbi decoding over a chain of transition matrices in the max-plus semiring."""

from collections.abc import Sequence

import numpy as np


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus matrix product: the best score for each start and end state. It is associative."""
    return (left[:, :, None] + right[None]).max(axis=1)


def viterbi_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the highest-scoring state sequence: one state before each matrix and one after the last.

    Multiplies adjacent matrices pairwise, recursively solves the half-length chain, then recovers each
    intermediate state from its two neighbours. Ties go to the lower state index.
    """
    if len(matrices) == 1:
        return [
            int(state)
            for state in np.unravel_index(matrices[0].argmax(), matrices[0].shape)
        ]
    pairs = [matrices[start : start + 2] for start in range(0, len(matrices), 2)]
    boundary_states = viterbi_path(
        [product(*pair) if len(pair) == 2 else pair[0] for pair in pairs]
    )
    states = boundary_states[:1]
    for pair, start_state, end_state in zip(
        pairs, boundary_states, boundary_states[1:]
    ):
        if len(pair) == 2:
            states.append(int((pair[0][start_state] + pair[1][:, end_state]).argmax()))
        states.append(end_state)
    return states
