"""Jobs that validate and read the CSV files delivered by shops."""

import logging

from pyspark.sql import DataFrame, SparkSession

from marketmill.model import DELIVERED_FILES, INT, TEXT, TIMESTAMP_NTZ, schema
from marketmill.sources.deliveries import (
    check_deliveries,
    faulty_deliveries,
    lenient_value,
    read_records,
    split_into_records,
)
from marketmill.sources.store import Store
from marketmill.sources.tables import read_table

log = logging.getLogger(__name__)

DELIVERED_REVIEWS_SCHEMA = schema(
    review_id=TEXT,
    order_id=TEXT,
    review_score=INT,
    review_comment_title=TEXT,
    review_comment_message=TEXT,
    review_creation_date=TIMESTAMP_NTZ,
    review_answer_timestamp=TIMESTAMP_NTZ,
)


def csv_delivery_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each delivery's missing and unreadable datasets, along with the hash of each file.

    The result is stored as `manifest`, including each file's error, alongside a `faulty_deliveries` summary.
    """
    with Store.at(spark, output_dir, "deliveries").replacing() as draft:
        manifest_df = draft.write_one(
            "manifest", check_deliveries(read_table(spark, data_dir, DELIVERED_FILES))
        )
        draft.write_one("faulty_deliveries", faulty_deliveries(manifest_df))
    return manifest_df.drop("fault")


def csv_reviews_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all delivered review files into typed rows, recording unreadable files and their errors in the store."""
    files_df = split_into_records(
        read_table(spark, data_dir, DELIVERED_FILES).filter("file_name = 'reviews.csv'")
    )
    unreadable_df = files_df.filter("fault IS NOT NULL").select(
        "delivery_id", "file_name", "fault"
    )
    store = Store.at(spark, output_dir, "delivered-reviews")
    store.replace({"unreadable_files": unreadable_df})
    if unreadable_count := store.current().row_count("unreadable_files"):
        log.warning(
            "%d review files are unreadable; their faults are listed in %s",
            unreadable_count,
            store.folder.path,
        )
    return read_records(files_df, DELIVERED_REVIEWS_SCHEMA, lenient_value)
