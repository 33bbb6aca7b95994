"""Integration tests for the LLM queries and corpus pipeline on the sample tables."""

import duckdb
import pytest

import corpus_pipeline
from marketmill.crosscheck import expected_sql
from marketmill.llm import queries
from marketmill.llm.mixing import MixConfig
from marketmill.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_close, sort_rows, rows

EXPECTED_SQL = expected_sql(queries)


@pytest.fixture(scope="module")
def folder(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def database(folder):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "labels", "pages"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection


@pytest.fixture
def ask(spark, folder, database):
    """Return a helper that registers a query's output as `result` in DuckDB and runs single-row SQL against it."""

    def run_and_fetch_row(query, sql: str) -> tuple:
        database.register("result", query(spark, folder).toArrow())
        (row,) = database.sql(sql).fetchall()
        return row

    return run_and_fetch_row


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, folder, database, query):
    actual_df = getattr(queries, query)(spark, folder)
    expected = database.sql(EXPECTED_SQL[query])
    assert actual_df.columns == expected.columns
    assert_close(rows(actual_df), sort_rows(expected.fetchall()))


def test_source_mix_increases_word_count_by_50_percent(ask):
    per_source_sql = "SELECT count(*) n, sum(size) size, sum(taken) taken, max(target) target FROM result GROUP BY source"
    totals_sql = f"SELECT sum(n), sum(target) / sum(size), sum(taken) / sum(size), max(taken / size) FROM ({per_source_sql})"
    assert ask(queries.source_mix, totals_sql) == (
        1000,
        pytest.approx(1.5),
        pytest.approx(1.5, abs=0.06),
        2,
    )


def test_source_mix_reports_duplicate_rows_separately(spark, tmp_path):
    docs = documents(spark, ["one two", None])
    docs.union(docs).write.parquet(str(tmp_path / "documents.parquet"))
    mixed_df = queries.source_mix(spark, str(tmp_path), MixConfig([1], volume=2))
    assert (
        rows(mixed_df.select("doc_id", "size", "source_size", "taken"))
        == [(0, 2, 4, 4)] * 2 + [(1, 0, 4, 0)] * 2
    )


def test_extracts_article_from_every_page(ask):
    stripped_expr = r"regexp_replace(regexp_extract(html, '(?s)<article>.*</article>'), '<[^>]*>|\s', '', 'g')"
    article_expr = f"""replace(replace({stripped_expr}, '&quot;', '"'), '&amp;', '&')"""
    predicate = rf"regexp_replace(text, '\s', '', 'g') = {article_expr} AND n_chars = length(text)"
    assert ask(
        queries.page_main_text,
        f"SELECT count(*) FROM result JOIN pages USING (page_id) WHERE {predicate}",
    ) == (250,)


def test_tokenization_round_trips_every_document(ask):
    assert ask(
        queries.sentence_piece_ids,
        "SELECT count(*) FROM result WHERE round_trip AND n_tokens > 0",
    ) == (1000,)


def test_shards_are_balanced_and_contain_all_documents(ask):
    join_sql = "result JOIN documents USING (doc_id) WHERE size = strlen(text) + 1"
    sql = f"SELECT count(DISTINCT (shard, slot)), max(shard), max(slot) FROM {join_sql}"
    assert ask(queries.shuffled_shards, sql) == (1000, 7, 124)


def test_language_identification_accuracy_on_held_out_documents(ask):
    sql = "SELECT avg((lang = lang_pred)::int) FROM result JOIN documents USING (doc_id) WHERE held_out"
    assert ask(queries.document_languages, sql)[0] >= 0.98


def test_unsupervised_quality_rules_match_labels(ask):
    sql = "SELECT avg((kept::int = quality)::int) FROM result JOIN labels USING (doc_id) WHERE NOT base_failed"
    assert ask(queries.quality_verdicts, sql)[0] >= 0.99


def test_quality_classifier_accuracy_on_held_out_documents(ask):
    sql = "SELECT avg((predicted = quality)::int) FROM result JOIN labels USING (doc_id) WHERE held_out"
    assert ask(queries.quality_scores, sql)[0] >= 0.97


def test_token_file_offsets_are_contiguous(ask):
    offset_expr = "sum(n_tokens) OVER (ORDER BY doc_id) - n_tokens"
    assert ask(
        queries.token_file_index,
        f"SELECT count(*) FROM (FROM result QUALIFY start = {offset_expr})",
    ) == (1000,)


def test_each_pipeline_stage_produces_expected_output(spark):
    clean_texts = [prose(seed) for seed in range(30)]
    dirty_texts = [
        clean_texts[0].replace(" ", " | "),
        "Bada lomo kota.",
        clean_texts[1],
        f"{clean_texts[2]} bada",
        "12 34",
        *EDGE_CASE_TEXTS[:3],
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_texts, *dirty_texts], source=None),
        "score",
        "kept",
        "copy",
        "size",
    )
    docs, columns, ids_by_stage = (
        docs.union(docs.filter("doc_id = 5")),
        docs.columns,
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""))
        ids_by_stage.append([doc_id for (doc_id,) in rows(docs.select("doc_id"))])
    assert ids_by_stage[:3] == [
        sorted([*range(34), 5]),
        sorted([*range(30), 5, 32, 33]),
        [*range(30)],
    ]
    assert (
        set(ids_by_stage[3]) == set(range(30))
        and 36 < len(ids_by_stage[3]) < 54
        and ids_by_stage[4] == ids_by_stage[3]
    )
    assert docs.filter("round_trip AND size(ids) > 100").count() == len(ids_by_stage[4])
    assert_columns_unchanged(docs, "score", "kept", "copy", "size")


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
