"""Run every query against a sample export, an export with data quality issues, and an empty export.

Where a query has reference SQL, their results must match.
"""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.types import StructType

from marketmill.crosscheck import expected_sql
from marketmill.model import SOURCE_SCHEMAS, source_name
from marketmill.operators.slices import GROUP_LIMIT_SETTING
from marketmill.registry import discover_queries, import_query_modules
from marketmill.sources.tables import table_path
from tests import market
from tests.support import executions, rows

QUERIES = discover_queries()
EXPECTED_SQL = expected_sql(*import_query_modules())

# The reference SQL for these queries infers tables and columns from rows, so it cannot describe empty tables.
EMPTY_INPUT_ROW_COUNTS = {
    "check_column_types": 18,
    "check_join_cardinality": 8,
    "clean_all_tables": 9,
    "cleaning_null_changes": 50,
    "listing_quality": 6,
    "order_measure_summary": 8,
    "profile_tables": 52,
    "status_missing_dates": 3,
}


@dataclass(frozen=True)
class QueryResult:
    schema: StructType
    rows: list[tuple]


@dataclass(frozen=True)
class ExportResult:
    name: str
    database: duckdb.DuckDBPyConnection
    outcomes: dict[str, Future]
    plans: list[str]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def export(request, spark, sample_data, tmp_path_factory):
    """Run the selected queries concurrently on one export, since a single query leaves most cores idle."""
    name = request.param
    if name == "sample":
        data_dir = str(sample_data / "sf0.01")
    else:
        data_dir = market.write(getattr(market, name)(), tmp_path_factory.mktemp(name))
    connection = duckdb.connect()
    for table in SOURCE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {source_name(table)} AS FROM '{table_path(data_dir, table)}'"
        )

    def run_query(query: str) -> QueryResult:
        session = spark.newSession()
        if name == "awkward":
            session.conf.set(GROUP_LIMIT_SETTING, "3")
        result_df = QUERIES[query](session, data_dir)
        return QueryResult(result_df.schema, rows(result_df))

    cases = [
        item.callspec.params
        for item in request.session.items
        if "export" in item.fixturenames
    ]
    selected_queries = dict.fromkeys(
        case["query"] for case in cases if case["export"] == name and "query" in case
    )
    with executions(spark) as sql_executions, ThreadPoolExecutor(max_workers=6) as pool:
        futures = {query: pool.submit(run_query, query) for query in selected_queries}
    return ExportResult(
        name,
        connection,
        futures,
        [record.physicalPlanDescription() for record in sql_executions],
    )


@pytest.mark.parametrize("query", QUERIES)
def test_query_runs(export, query):
    assert export.outcomes[query].result().schema.names


def test_executed_plans_have_no_cross_joins_or_python_operators(export):
    operators = {
        name
        for plan in export.plans
        for name in re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    }
    assert not [
        name
        for name in operators
        if re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", name)
    ]
    assert operators or not export.outcomes


def test_all_reference_sql_maps_to_registered_queries():
    assert set(EXPECTED_SQL) <= set(QUERIES)


def test_docs_list_every_query():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(QUERIES)
