"""Mix sources to target weights by upsampling and downsampling documents, using only built-in DataFrame functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm.frames import broadcast_if_small, pack_columns, unpack_columns
from marketmill.llm.words import WORD
from marketmill.operators.joins import null_safe_join
from marketmill.operators.ordering import add_row_numbers
from marketmill.sources.scratch import materialize

RATE_ROW_BYTES = 64


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    `weights` is either a mapping from source to weight, which excludes unlisted sources, or a sequence
    assigned round-robin to the sources sorted by name, nulls last. The total target is `volume` times the
    corpus size. Each source is capped at `max_epochs` times its own size, and any shortfall is redistributed
    to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs at least one weight, and none of its numbers may be negative"
            )


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(WORD)).cast("long")


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    keep_unused: bool = False,
) -> DataFrame:
    """Resample documents to the configured source weights, returning one row per sampled copy.

    A source's sampling rate is its target divided by its size. Each document appears floor(rate) times, plus
    once more if a hash of the seed and `doc_id` is below the rate's fractional part, so reruns and task retries
    are deterministic. Documents are not shuffled unless the rate table is too large to broadcast.

    `size` is a document's token count and defaults to its word count. The result has the columns of `docs`,
    then `source_size`, `target` and `copy` (zero-based), which replace any columns of the same name. With
    `keep_unused`, each unsampled document appears once with a null `copy`.

    A null source is treated as its own source. A null size counts as 0, and a source of size 0 is not sampled.
    Rows are not deduplicated; rows with the same id, including null, get the same random draw. Empty input
    gives an empty result.
    """
    size = word_count() if size is None else size
    rates, size_bytes = _source_rates(docs.select("source", size.alias("size")), config)
    packed = pack_columns(
        docs,
        source=F.col("source"),
        draw=_hash_to_uniform(F.xxhash64(F.lit(config.seed), "doc_id")),
    )
    with_rates = null_safe_join(
        packed, broadcast_if_small(rates, size_bytes), ["source"]
    )
    num_copies = (
        F.floor("rate") + (F.col("draw") < F.col("rate") % 1).cast("int")
    ).cast("int")
    copy_indices = F.when(num_copies > 0, F.sequence(F.lit(0), num_copies - 1))
    explode_fn = F.explode_outer if keep_unused else F.explode
    return unpack_columns(
        with_rates.withColumn("copy", explode_fn(copy_indices)),
        "source_size",
        "target",
        "copy",
    )


def _hash_to_uniform(hash_value: Column) -> Column:
    return F.shiftrightunsigned(hash_value, 11) / float(1 << 53)


def _source_rates(doc_sizes: DataFrame, config: MixConfig) -> tuple[DataFrame, int]:
    """Return a table of each source's size, target and sampling rate, and its estimated size in bytes.

    Uses water-filling: each target is the source's weight times a shared scale factor, limited by its cap.
    The scale increases until no more sources reach their cap; each iteration is one aggregation over the sources.
    """
    source_sizes = doc_sizes.groupBy("source").agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("source_size")
    )
    sources = _with_weights(source_sizes, config.weights)
    cap = F.col("source_size") * float(config.max_epochs)
    weight = F.col("weight")
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * scale
        corpus_size, capped_size, uncapped_weight, num_capped, size_bytes = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
            F.sum(F.octet_length(F.concat_ws("", "source")) + RATE_ROW_BYTES),
        ).first()
        if not uncapped_weight or num_capped <= prev_num_capped:
            break
        scale = (config.volume * corpus_size - capped_size) / uncapped_weight
        prev_num_capped = num_capped
    target = F.least(cap, weight * scale)
    rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    return (
        sources.select(
            "source", "source_size", target.alias("target"), rate.alias("rate")
        ),
        size_bytes or 0,
    )


def _with_weights(
    source_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return materialize(
            source_sizes.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
        )
    ranked = add_row_numbers(source_sizes, [F.asc_nulls_last("source")], "place")
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    return ranked.withColumn(
        "weight", weight_array[(F.col("place") - 1) % len(weights)]
    )
