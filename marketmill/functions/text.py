"""Text normalisation."""

import json
import unicodedata
from functools import cache

from marketmill.functions.sql import Sql, literal

ZIP_DIGITS = 5

# No character beyond the first two Unicode planes is whitespace or decomposes to ASCII.
_CODE_POINTS = range(0x20000)
_NORMALISED_RUN_OR_CHAR = r"(?s)[\p{ASCII}&&[^A-Z]]+|."


def pad_zip(zip_code: Sql) -> Sql:
    """Cast a ZIP prefix to string and left-pad it with zeros after any minus sign. Longer values are not truncated."""
    text = f"CAST({zip_code} AS string)"
    padded = f"lpad({text}, greatest(length({text}), {ZIP_DIGITS}), '0')"
    return f"IF(startswith({text}, '-'), concat('-', replace({padded}, '-')), {padded})"


def full_match(text: Sql, pattern: str) -> Sql:
    """Check whether the entire text matches a regular expression. Anchoring with `$` would allow a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def normalise_text(text: Sql) -> Sql:
    """Normalise spelling variants: trim whitespace, lowercase, apply NFKD and drop non-ASCII characters.

    Spark has no built-in Unicode normalisation. Since only ASCII is kept, each character's output is
    independent of its neighbours, so a per-character lookup gives the same result without a Python worker.
    """
    stripped = f"btrim({text}, {_whitespace_chars()})"
    segments = f"regexp_extract_all({stripped}, {literal(_NORMALISED_RUN_OR_CHAR)}, 0)"
    folded = f"""CASE WHEN ascii(piece) < 128 AND piece NOT BETWEEN 'A' AND 'Z' THEN piece
                      ELSE try_element_at({_ascii_folding_map()}, piece) END"""
    return f"array_join(transform({segments}, piece -> {folded}), '')"


@cache
def _whitespace_chars() -> Sql:
    return literal("".join(filter(str.isspace, map(chr, _CODE_POINTS))))


@cache
def _ascii_folding_map() -> Sql:
    """Build a map from characters to their ASCII-folded form, omitting unchanged characters and empty results."""
    mapping = {}
    for character in map(chr, _CODE_POINTS):
        decomposed = unicodedata.normalize("NFKD", character.lower())
        if decomposed != character and (
            ascii_chars := "".join(filter(str.isascii, decomposed))
        ):
            mapping[character] = ascii_chars
    return f"from_json({literal(json.dumps(mapping, ensure_ascii=False, separators=(',', ':')))}, 'map<string,string>')"
