"""Word, character and line statistics used by the text quality filters."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from marketmill.llm.batches import (
    offsets_of,
    segment_ids,
    run_starts,
    struct_of,
    vectorised_udf,
)
from marketmill.llm.frames import text_of
from marketmill.llm.words import map_characters, split_words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
SHORT_WORD = 3
BLANK, LOWER, UPPER, DIGIT, SYMBOL, STOP, OTHER = KINDS = range(7)

COUNTS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur more than once, the first time included",
    "n_lines": "lines with a word",
    "n_letters": "letters of any script",
    "n_upper": "capital letters",
    "n_digits": "digits",
    "n_stops": "full stops, question marks and exclamation marks",
    "n_short_words": "words of at most three code points",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
}


def text_counts(text_col: str = "text") -> Column:
    """Return a struct of all COUNTS, computed over the full text. All counts are 0 for null or empty text."""
    return vectorised_udf(count_texts, ", ".join(f"{name} bigint" for name in COUNTS))(
        text_of(text_col)
    )


def count_texts(texts: pa.Array) -> pa.StructArray:
    counts = {**_word_counts(texts), **_character_counts(texts), **_line_counts(texts)}
    return struct_of({name: counts[name].astype(np.int64) for name in COUNTS})


def _classify_character(character: str) -> int:
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    for chars, char_class in ((" \t\n\v\f\r", BLANK), (SYMBOLS, SYMBOL), (".?!", STOP)):
        if character in chars:
            return char_class
    return DIGIT if character.isdigit() else OTHER


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    char_classes, offsets = map_characters(texts, _classify_character)
    bin_indices = segment_ids(offsets) * len(KINDS) + char_classes.view(np.int32)
    counts = (
        np.bincount(bin_indices, minlength=len(texts) * len(KINDS))
        .reshape(-1, len(KINDS))
        .T
    )
    return {
        "word_chars": np.diff(offsets) - counts[BLANK],
        "n_symbols": counts[SYMBOL],
        "n_letters": counts[LOWER] + counts[UPPER],
        "n_upper": counts[UPPER],
        "n_digits": counts[DIGIT],
        "n_stops": counts[STOP],
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_ids = segment_ids(offsets_of(line_lists))[has_word].astype(np.int64)
    line_keys = np.sort(
        (text_ids << 32) | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    dup_text_ids = line_keys[~run_starts(line_keys)] >> 32
    return {
        "n_lines": np.bincount(text_ids, minlength=len(texts)),
        "n_dup_lines": np.bincount(dup_text_ids, minlength=len(texts)),
    }


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    text_ids = segment_ids(words.offsets)
    word_keys = np.sort((words.ids.astype(np.int64) << 32) | np.arange(len(text_ids)))
    positions = word_keys & 0xFFFFFFFF
    group_starts = np.flatnonzero(run_starts(word_keys >> 32, text_ids[positions]))
    term_freqs = np.diff(group_starts, append=len(positions))
    term_text_ids = text_ids[positions[group_starts]]
    max_term_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_freq, term_text_ids, term_freqs)
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[positions] = np.repeat(term_freqs > 1, term_freqs)
    is_short = (
        pc.utf8_length(words.vocabulary.view(pa.large_string())).to_numpy()
        <= SHORT_WORD
    )
    return {
        "n_words": np.diff(words.offsets),
        "n_repeat_words": np.bincount(
            text_ids[_in_repeated_window(words.ids, text_ids, is_repeated)],
            minlength=len(texts),
        ),
        "n_short_words": np.bincount(
            text_ids[is_short[words.ids]], minlength=len(texts)
        ),
        "n_distinct_words": np.bincount(term_text_ids, minlength=len(texts)),
        "n_top_word": max_term_freq,
    }


def _in_repeated_window(
    word_ids: np.ndarray, text_ids: np.ndarray, is_repeated: np.ndarray
) -> np.ndarray:
    """Flag words in an n-gram that repeats within their text. Only n-grams of repeated words are compared."""
    starts = np.flatnonzero(is_repeated[: max(len(word_ids) - REPEAT_WINDOW + 1, 0)])
    for offset in range(1, REPEAT_WINDOW):
        starts = starts[
            is_repeated[starts + offset]
            & (text_ids[starts + offset] == text_ids[starts])
        ]
    # Dictionary-encode the prefixes after each word to keep the key collision-free and within 64 bits.
    ngram_ids = text_ids[starts]
    for offset in range(REPEAT_WINDOW):
        prefix_keys = pa.array(
            (ngram_ids.astype(np.int64) << 32) | word_ids[starts + offset]
        )
        ngram_ids = prefix_keys.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    in_repeated_ngram = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_ngram[repeated_starts + offset] = True
    return in_repeated_ngram
