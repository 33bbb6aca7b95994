import pandas as pd
import pytest

from marketmill.cleaning import queries
from marketmill.cleaning.jobs import store_cleaned
from marketmill.cleaning.tables import clean_reviews, clean_translation
from marketmill.errors import DataError
from marketmill.model import CLEAN_SCHEMAS, LATITUDE_RANGE, LONGITUDE_RANGE, TABLES
from marketmill.sources.tables import read_raw_tables, table_path
from tests import market
from tests.support import collect_by_key, get_file_mtimes, rows


def test_cleaned_tables_match_declared_schemas(clean):
    assert {name: df.schema for name, df in clean.items()} == CLEAN_SCHEMAS


def test_flags_out_of_order_timestamps_but_not_nulls(clean):
    assert rows(clean["orders"].select("order_id", *TABLES["orders"].flags)) == [
        ("bare", False, False, False),
        ("basket", True, False, False),
        ("slow", False, False, False),
    ]


def test_payment_flags(clean):
    assert rows(
        clean["payments"].select(
            "order_id", "payment_sequential", *TABLES["payments"].flags
        )
    ) == [
        ("basket", 1, False, False),
        ("basket", 2, True, False),
        ("slow", 2, False, True),
    ]


def test_zero_weight_is_set_to_null_and_flagged(clean):
    assert rows(
        clean["products"].select(
            "product_category_name", "product_weight_g", "flag_zero_weight"
        )
    ) == [
        ("luzes", None, True),
        ("pipas", 300.0, False),
        ("unknown", None, False),
    ]


def test_geolocation_drops_exact_duplicates_but_counts_spelling_variants(clean):
    assert rows(clean["geolocation"]) == [
        ("01234", -23.5, -46.5, "sao tome", "AA"),
        ("77001", 5.3, -34.8, "ponta", "BB"),
    ]


def test_latest_review_prefers_unanswered_and_breaks_ties_by_highest_id(spark):
    latest_df = clean_reviews(market.frames(spark, market.awkward())["reviews"])
    assert rows(
        latest_df.select("order_id", "review_id", "review_score", "has_comment")
    ) == [
        ("basket", "r2", 5, True),
        ("ghost", "r1", 9, False),
        ("slow", "r0", None, True),
        ("twin", "ra", 3, False),
    ]


def test_manual_translations_only_fill_missing_entries(clean):
    assert dict(rows(clean["translation"]))["pc_gamer"] == "gaming_computers"
    assert rows(clean_translation(clean["translation"])) == rows(clean["translation"])


def test_unparsable_timestamp_aborts_cleaning_before_any_write(
    spark, store, tmp_path, caplog
):
    invalid_dir = market.write(market.awkward(), tmp_path)
    with pytest.raises(
        DataError,
        match=r"raw_items \(shipping_limit_date\).*raw_reviews \(review_answer_timestamp\)",
    ):
        store_cleaned(read_raw_tables(spark, invalid_dir), store)
    items_df = queries.clean_order_items(spark, invalid_dir, store.folder.path)
    assert items_df.where("shipping_limit_date IS NULL").count() == 2
    assert "unparsable_time" in caplog.text
    assert not get_file_mtimes(store.folder.path)


def test_approx_zip_centres_are_within_tolerance_of_medians(spark, sample_data):
    points = pd.read_parquet(
        table_path(sample_data / "sf0.1", "geolocation")
    ).drop_duplicates()
    points = points[
        points.geolocation_lat.between(*LATITUDE_RANGE)
        & points.geolocation_lng.between(*LONGITUDE_RANGE)
    ]
    centres_by_zip = collect_by_key(
        queries.approx_zip_centres(spark, sample_data / "sf0.1"), "zip_code_prefix"
    )
    assert len(centres_by_zip) == points.geolocation_zip_code_prefix.nunique()
    for zip_code, zip_points in points.groupby("geolocation_zip_code_prefix"):
        row = centres_by_zip[f"{zip_code:05}"]
        assert row.point_count == len(zip_points)
        for values, centre in (
            (zip_points.geolocation_lat, row.latitude),
            (zip_points.geolocation_lng, row.longitude),
        ):
            assert max((values < centre).sum(), (values > centre).sum()) <= 0.51 * len(
                zip_points
            )
