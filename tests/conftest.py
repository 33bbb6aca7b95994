import os
from pathlib import Path

import pytest

from marketmill.cleaning.jobs import store_cleaned
from marketmill.session import build_session
from marketmill.sources.store import Store
from marketmill.sources.tables import read_raw_tables
from tests import market


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose any dependence on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Some tests inspect executed query plans and need their input paths untruncated.
    settings |= {
        "spark.sql.ui.retainedExecutions": "100000",
        "spark.sql.maxMetadataStringLength": "400",
    }
    # Other tests sum shuffle metrics across stages.
    settings |= {"spark.ui.retainedStages": "100000"}
    # Allow one retry per task, since a cluster would also retry failed tasks.
    session = build_session("local[*,2]", {**settings, "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sound_dir(tmp_path_factory) -> str:
    return market.write(market.sound(), tmp_path_factory.mktemp("sound"))


@pytest.fixture(scope="session")
def clean_store(spark, sound_dir, tmp_path_factory) -> Store:
    store = Store(spark, tmp_path_factory.mktemp("clean"))
    store_cleaned(read_raw_tables(spark, sound_dir), store)
    return store


@pytest.fixture(scope="session")
def clean(clean_store):
    """Return the cleaned tables of the small, valid marketplace dataset."""
    return dict(clean_store.published())


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")
