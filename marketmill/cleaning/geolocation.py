"""Aggregate coordinate samples into one location per ZIP prefix.

This is the largest table and it can be heavily skewed: the number of prefixes barely grows with the
row count, and one prefix can hold a large share of all points. No step therefore shuffles all points
of a prefix to a single task without counting them first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketmill.functions.sql import explode_records, named, with_named
from marketmill.functions.text import normalise_text, pad_zip
from marketmill.model import LATITUDE_RANGE, LONGITUDE_RANGE
from marketmill.operators.grouping import most_frequent
from marketmill.operators.quantiles import exact_medians
from marketmill.operators.slices import GROUP_SIZE
from marketmill.sources.scratch import materialize

ZIP = "geolocation_zip_code_prefix"
LAT, LNG = "geolocation_lat", "geolocation_lng"
CITY = "geolocation_city"
STATE = "geolocation_state"

# Never true for null or NaN coordinates.
IN_COUNTRY = " AND ".join(
    f"{axis} >= {low}D AND {axis} <= {high}D"
    for axis, (low, high) in ((LAT, LATITUDE_RANGE), (LNG, LONGITUDE_RANGE))
)

# The relative rank error of an approximate median is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 500


def clean_geolocation(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the median coordinates and most frequent city and state for each ZIP prefix with in-country points."""
    points_df = materialize(filter_valid_points(raw))
    group_keys = [*within, ZIP]
    modes_df = materialize(_most_frequent_city_state(points_df, group_keys))
    locations_df = exact_medians(
        points_df, group_keys, [LAT, LNG], sizes=modes_df
    ).join(modes_df.drop(GROUP_SIZE), group_keys, "left")
    return with_named(locations_df, **{ZIP: pad_zip(ZIP)})


def filter_valid_points(raw: DataFrame) -> DataFrame:
    """Return distinct in-country rows with a ZIP prefix. Rows differing only in spelling count as separate points."""
    return raw.filter(f"{ZIP} IS NOT NULL AND {IN_COUNTRY}").distinct()


def get_geolocated_zips(raw: DataFrame) -> DataFrame:
    """Return only the ZIP column of `clean_geolocation`, avoiding the cost of computing medians."""
    return (
        raw.filter(f"{ZIP} IS NOT NULL AND {IN_COUNTRY}")
        .select(ZIP)
        .distinct()
        .select(*named(**{ZIP: pad_zip(ZIP)}))
    )


def approximate_centres(raw: DataFrame) -> DataFrame:
    """Compute approximate median coordinates per ZIP prefix. Mergeable sketches avoid sorting a skewed prefix."""
    median_exprs = {
        name: f"approx_percentile({axis}, 0.5, {SKETCH_ACCURACY})"
        for name, axis in (("latitude", LAT), ("longitude", LNG))
    }
    centres_df = (
        filter_valid_points(raw)
        .groupBy(ZIP)
        .agg(*named(point_count="count(*)", **median_exprs))
    )
    return centres_df.select(
        *named(zip_code_prefix=pad_zip(ZIP)), "point_count", *median_exprs
    )


def count_discarded_points(raw: DataFrame) -> DataFrame:
    """Count the raw points with missing or out-of-country coordinates for each affected ZIP prefix."""
    counts_df = raw.groupBy(ZIP).agg(
        *named(point_count="count(*)", kept=f"count_if({IN_COUNTRY})")
    )
    return counts_df.filter("kept < point_count").select(
        *named(
            zip_code_prefix=pad_zip(ZIP),
            point_count="point_count",
            discarded_count="point_count - kept",
            loses_all_points="kept = 0",
        )
    )


def _most_frequent_city_state(points_df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute the modes of city and state independently. Pre-aggregating normalises each spelling only once.

    Each point is counted twice, once per column, so half the total count is the GROUP_SIZE of the prefix.
    """
    spellings_df = points_df.groupBy(*group_keys, CITY, STATE).count()
    explode_expr = explode_records(
        [{CITY: normalise_text(CITY), STATE: "NULL"}, {CITY: "NULL", STATE: STATE}]
    )
    counts_df = (
        spellings_df.selectExpr(*group_keys, explode_expr, "count")
        .groupBy(*group_keys, CITY, STATE)
        .agg(*named(votes="sum(count)"))
    )
    mode_exprs = {name: most_frequent(name, "votes") for name in (CITY, STATE)}
    return counts_df.groupBy(*group_keys).agg(
        *named(**mode_exprs, **{GROUP_SIZE: "sum(votes) DIV 2"})
    )
