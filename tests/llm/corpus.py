"""Small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from marketmill.operators.frames import create_literal_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": "ba da ga la ma na ra sa ta ko lo mo".split(),
    "ee": "zü kür ßen pfe öch wig schu hin ver ex".split(),
    "ii": "ки ми ни ри ду жу лу ше вя".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "a\0b c d   e\u0085",
    "😀 é é 漢字 ٣",
    "x" * 5000,
]


def prose(seed: int, words: int = 120, lang: str = "aa") -> str:
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, texts, lang: str | None = "aa", source: str | None = "web"
) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return create_literal_df(
        spark,
        [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns plus some prone to name collisions or quoting bugs, each holding its own name."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in (*names, "row", "id", "a.b"))
    )


def assert_columns_unchanged(df: DataFrame, *names: str) -> None:
    names = (*names, "row", "id", "a.b")
    assert {
        tuple(row) for row in df.select(*(f"`{name}`" for name in names)).collect()
    } == {names}
