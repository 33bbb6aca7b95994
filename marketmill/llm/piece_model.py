"""Executor-side SentencePiece operations: batch encoding and decoding, and per-chunk transfer matrices.

The state at a chunk boundary is the piece that covers the first character after it. A chunk's transfer matrix
holds the score of the best path from each entry state to each exit state.

For a unigram model this is the standard Viterbi recursion. A BPE model does not maximise a score, but is also
a path problem: a sequence of pieces is the text's encoding if and only if every contiguous subsequence encodes
to itself. All other transitions score negative infinity, so the only remaining path is the encoding.
"""

from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from marketmill.llm.batches import bytes_of, offsets_of
from marketmill.llm.word_cache import ID_LISTS, WordCache

SPACE_MARK = "▁"
# Appending this protobuf field to a model disables its character map, dummy prefix and whitespace collapsing.
WITHOUT_NORMALISATION = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

Span = tuple[int, int]


class PieceModel:
    def __init__(self, proto: bytes):
        self._model = model = SentencePieceProcessor(model_proto=proto)
        self._bare = SentencePieceProcessor(
            model_proto=proto + WITHOUT_NORMALISATION, num_threads=1
        )
        all_ids = list(range(model.get_piece_size()))
        self._scores = np.array(model.get_score(all_ids))
        self._has_bytes = any(is_byte := model.is_byte(all_ids))
        is_special = np.any(
            [
                is_byte,
                model.is_control(all_ids),
                model.is_unknown(all_ids),
                model.is_unused(all_ids),
            ],
            axis=0,
        )
        regular_ids = np.flatnonzero(~is_special).tolist()
        self._ids = dict(zip(model.id_to_piece(regular_ids), regular_ids))
        self._longest = max(map(len, self._ids))
        self._joined = {
            left + right for piece in self._ids for left, right in pairwise(piece)
        }
        self._by_word = not any(
            left != SPACE_MARK and right == SPACE_MARK for left, right in self._joined
        )
        self._is_unigram = _supports_nbest(model)
        self._cache = WordCache(
            lambda words: pa.array(self._bare.encode(words), ID_LISTS)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self.encode_normalised(
            pa.array(map(self._model.normalize, texts.to_pylist()), pa.large_string())
        )

    def encode_normalised(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = bytes_of(texts)
        return self._cache.encode(
            data, offsets, _word_starts(data) if self._by_word else offsets
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of ids to text. Null and out-of-vocabulary ids decode as the unknown piece."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._scores)), ids, self._model.unk_id()
        )
        offsets = offsets_of(id_lists)
        spans = pairwise((offsets - offsets[0]).tolist())
        return pa.array(
            [
                self._model.decode(ids[start:stop].tolist()) or ""
                for start, stop in spans
            ],
            pa.string(),
        )

    def chunks(self, text: str, chunk_chars: int) -> Iterator[dict]:
        """Yield chunks of normalised text, each spanning `begin` to `end` plus enough context to find its states."""
        text, margin = self._model.normalize(text), self._longest
        boundaries = range(0, len(text), max(chunk_chars, 2 * margin))[1:]
        for begin, end in pairwise(
            [
                0,
                *(pos for pos in boundaries if not self._in_unknown_run(text, pos)),
                len(text),
            ]
        ):
            offset = max(begin - margin, 0)
            yield {
                "text": text[offset : end + margin],
                "begin": begin - offset,
                "end": end - offset,
            }

    def transfer(self, text: str, begin: int, end: int) -> dict:
        """Return a chunk's transfer matrix, up to an additive constant, and the start offset of each state's piece."""
        entries = self._covering(text, begin) if begin else [(0, 0)]
        exits = self._covering(text, end) if end < len(text) else [(end, end)]
        interior = range(
            max(stop for _, stop in entries) + 1, min(start for start, _ in exits)
        )
        first_split = self._seam(text, interior)
        last_split = self._seam(text, interior[::-1])

        def encode_span(start: int, stop: int) -> list[int]:
            # All paths are identical between the first and last forced split, so that segment can be skipped.
            parts = (
                [text[start:first_split], text[last_split:stop]]
                if first_split
                else [text[start:stop]]
            )
            return [piece_id for part in parts for piece_id in self._bare.encode(part)]

        def score_transition(entry: Span, exit: Span) -> float:
            head = self._ids_of(text[slice(*entry)])
            tail = self._ids_of(text[slice(*exit)])
            if self._is_unigram:
                return self._score(head + encode_span(entry[1], exit[0]))
            ids = encode_span(entry[0], exit[1])
            tail_start = len(ids) - len(tail)
            return (
                self._score(ids[:tail_start])
                if ids[: len(head)] == head and ids[tail_start:] == tail
                else -np.inf
            )

        return {
            "entries": [start for start, _ in entries],
            "exits": [start for start, _ in exits],
            "scores": [
                [score_transition(entry, exit) for exit in exits] for entry in entries
            ],
        }

    def _covering(self, text: str, pos: int) -> list[Span]:
        starts = range(max(pos - self._longest + 1, 0), pos + 1)
        stops = range(pos + 1, min(pos + self._longest, len(text)) + 1)
        spans = product(starts, stops)
        return [
            (start, stop)
            for start, stop in spans
            if stop - start == 1 or text[start:stop] in self._ids
        ]

    def _seam(self, text: str, positions: range) -> int | None:
        """Return the first of `positions` that no piece can span (a forced split), or None."""
        return next(
            (pos for pos in positions if text[pos - 1 : pos + 1] not in self._joined),
            None,
        )

    def _in_unknown_run(self, text: str, pos: int) -> bool:
        """Check if `pos` would split a run of unknown characters, which is a single piece without byte fallback."""
        return (
            not self._has_bytes
            and text[pos - 1] not in self._ids
            and text[pos] not in self._ids
        )

    def _ids_of(self, piece: str) -> list[int]:
        return [self._ids[piece]] if piece in self._ids else self._bare.encode(piece)

    def _score(self, ids: list[int]) -> float:
        return float(self._scores[ids].sum())


def _supports_nbest(model: SentencePieceProcessor) -> bool:
    """Check for n-best encoding, which only unigram models support. The library does not expose the model type."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset at which each run of space markers starts."""
    first, second, third = SPACE_MARK.encode()
    offsets = np.flatnonzero(data[:-2] == first)
    offsets = offsets[(data[offsets + 1] == second) & (data[offsets + 2] == third)]
    return offsets[np.diff(offsets, prepend=-4) > 3]
