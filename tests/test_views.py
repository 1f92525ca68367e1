"""Tests that views reflect current data, match the operators and can be shared across sessions."""

import re

import pytest

from logtally.operators.anomalies import list_anomalies
from logtally.operators.enrichment import enrich
from logtally.operators.health import service_summary
from logtally.operators.latency import profile_latency
from logtally.plans.catalog import append_to_catalog_table, publish_views
from logtally.plans.view_sql import enriched_sql
from logtally.plans.views import register_live_views, register_views, run_saved_query
from logtally.rules import Thresholds
from logtally.sources.datasets import read_logs
from logtally.sources.scratch import unique_scratch_name
from logtally.sources.sql_files import bundled_sql_path, split_statements
from logtally.sources.tables import log_table
from tests.builders import DAY, make_dirty_requests, make_request, table
from tests.compare import assert_same_rows
from tests.work import measured_work

ROWS = [
    *make_dirty_requests(2_000, seed=30, nulls=0.1),
    *[make_request(7, "busy")] * 130,
    *[make_request(None, "untimed", ms=None)] * 60,
]
TAIL_LATENCY_QUERY = """
SELECT service_name, count(*), max(service_p95_ms), count_if(is_latency_tail)
FROM enriched_logs GROUP BY 1 ORDER BY 1
"""


@pytest.fixture
def logs(spark, tmp_path):
    return log_table(spark, str(tmp_path / "the logs"))


def test_views_match_operator_output(spark):
    df = table(spark, ROWS)
    thresholds = Thresholds(frame_rows=20, tail_quantile=0.9, warning_z=1.5)
    register_views(df.withColumnRenamed("event_time", "timestamp"), thresholds)
    assert_same_rows(spark.table("latency_profile"), profile_latency(df, thresholds))
    anomalies_df = list_anomalies(enrich(df, thresholds), thresholds)
    assert_same_rows(spark.table("cost_anomalies"), anomalies_df)
    assert_same_rows(spark.table("service_summary"), service_summary(df, thresholds))


@pytest.mark.parametrize("slice_rows", [50, 73, 10**6])
def test_view_splits_skewed_services_without_changing_results(
    spark, capsys, slice_rows
):
    register_views(table(spark, ROWS))
    view_df = spark.sql(enriched_sql("raw_logs", Thresholds(), slice_rows))
    assert_same_rows(view_df, enrich(table(spark, ROWS)))
    view_df.explain()
    assert re.search(r"hashpartitioning\(service#\d+, slice", capsys.readouterr().out)


def test_enriched_view_shuffles_requests_only_once(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [make_request(n, ms=float(n % 10), cost=n % 7 / 1e4) for n in range(10_000)]
    register_views(table(spark, rows))
    with measured_work(spark) as metrics:
        result = spark.sql(enriched_sql("raw_logs", Thresholds(), 2_000)).toArrow()
    assert metrics.rows_shuffled < 1.2 * len(rows)
    assert_same_rows(result, enrich(table(spark, rows)))


def test_live_views_reflect_current_table_contents(spark, logs):
    logs.replace(table(spark, [make_request(n, ms=10.0) for n in range(100)]))
    with measured_work(spark) as registration_metrics:
        register_live_views(spark, logs.path)
    assert (registration_metrics.rows_read, registration_metrics.rows_written) == (0, 0)
    assert spark.sql(TAIL_LATENCY_QUERY).collect() == [("shop", 100, 10.0, 0)]
    slow_requests = [make_request(DAY + n, ms=1000.0) for n in range(100)]
    logs.append(table(spark, [*slow_requests, make_request(0, "new")]))
    assert spark.sql(TAIL_LATENCY_QUERY).collect() == [
        ("new", 1, 100.0, 0),
        ("shop", 200, 1000.0, 0),
    ]
    logs.replace(table(spark, [make_request(ms=1.0), make_request(ms=2.0)]))
    assert spark.sql(TAIL_LATENCY_QUERY).collect() == [("shop", 2, 1.95, 1)]


def test_dataframe_backed_views_update_after_refresh_table(spark, logs):
    logs.replace(table(spark, [make_request(n, ms=10.0) for n in range(100)]))
    register_views(read_logs(spark, logs.path))
    logs.append(table(spark, [make_request(DAY + n, ms=1000.0) for n in range(100)]))
    spark.sql("REFRESH TABLE raw_logs")
    assert spark.sql(TAIL_LATENCY_QUERY).collect() == [("shop", 200, 1000.0, 0)]


def test_sql_day_filter_prunes_partitions(spark, logs):
    logs.replace(
        table(
            spark, [make_request(day * DAY + n) for day in range(9) for n in range(10)]
        )
    )
    register_live_views(spark, logs.path)
    with measured_work(spark) as metrics:
        assert (
            len(
                spark.sql(
                    "SELECT * FROM raw_logs WHERE utc_day = '2025-06-03'"
                ).collect()
            )
            == 10
        )
    assert metrics.rows_read == 10


def test_published_views_reflect_later_appends_in_another_session(spark, tmp_path):
    name = unique_scratch_name("test")
    append_to_catalog_table(
        table(spark, [make_request(ms=1.0)] * 20), name, str(tmp_path / "it's here")
    )
    assert not publish_views(spark, name, str(tmp_path / "missing.sql"))
    assert not spark.catalog.tableExists(f"{name}_health")
    for _ in range(2):
        assert publish_views(spark, name, bundled_sql_path("catalog/health_views.sql"))
    append_to_catalog_table(
        table(spark, [make_request(None, status=500, ms=9.0)]), name
    )
    assert sorted(spark.newSession().table(f"{name}_health").collect()) == [
        ("shop", "HEALTHY", 20, 0, 0.0),
        ("shop", "WARNING", 1, 1, 0.0004),
    ]


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    first_statement = r"""SELECT 'a;\';--', "b;/*", r'c\', `d;`, 'it''s;'"""
    script = f"-- no; it's\n{first_statement}; ; /* a /* nested; */ it's; */ "
    script += "SELECT /*+ COALESCE(1) */ 2;\n--;"
    assert split_statements(script) == [first_statement, "SELECT /*+ COALESCE(1) */ 2"]


def test_plain_create_view_statements_can_reference_session_logs(spark, tmp_path):
    (tmp_path / "views.sql").write_text(
        "-- Two views; the second needs the first.\n"
        "CREATE OR REPLACE VIEW slow AS SELECT * FROM raw_logs WHERE response_ms > 100;\n"
        "create view slow_count as select count(*), ';' from slow;"
    )
    (tmp_path / "query.txt").write_text("SELECT * FROM slow_count;")
    df = table(spark, [make_request(ms=50.0), make_request(ms=150.0)])
    assert run_saved_query(
        df, str(tmp_path), str(tmp_path / "query.txt")
    ).collect() == [(1, ";")]
