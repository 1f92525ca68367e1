"""Run data quality checks and write the failing rows for later inspection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from logtally.functions.scoring import severity
from logtally.operators.enrichment import finalize_enrichment, compute_baselines
from logtally.operators.health import aggregate_request_totals, summarize_from_totals
from logtally.operators.quality import (
    Check,
    find_all_violations,
    row_to_json,
    violates_any,
    mart_checks,
    summarize_violations,
)
from logtally.operators.reconciliation import (
    find_mismatched_rows,
    summarize_parity_by_service,
)
from logtally.operators.staging import conform_to_log_schema
from logtally.rules import Thresholds
from logtally.scale.parallel import run_concurrently
from logtally.schema import (
    ANOMALY_SCHEMA,
    BOOLEAN,
    ENRICHED_SCHEMA,
    LOG_COLUMNS,
    LONG,
    STAGED_COLUMNS,
    STRING,
    build_schema,
)
from logtally.sources.scratch import materialize, scratch_scope
from logtally.sources.tables import Table, from_values

VIOLATION_SCHEMA = build_schema(
    check_name=STRING, column_name=STRING, offending_row=STRING
)
REPORT_SCHEMA = build_schema(
    relation=STRING,
    check_name=STRING,
    column_name=STRING,
    violations=LONG,
    passed=BOOLEAN,
)


def run_checks(
    df: DataFrame, checks: Sequence[Check], violations_path: str
) -> tuple[int, dict[Check, int]]:
    """Write violations to ``violations_path``; return the row count and per-check violation counts."""
    observation = Observation()
    count_exprs = [check.tally().alias(str(i)) for i, check in enumerate(checks)]
    writer = (
        find_all_violations(df, checks)
        .observe(observation, *count_exprs)
        .write.mode("overwrite")
    )
    # Count separately so the count uses Parquet footers and the checks are pushed down to the scan.
    row_count, _ = run_concurrently(
        df.sparkSession, df.count, lambda: writer.parquet(violations_path)
    )
    metrics = observation.get
    return row_count, {check: metrics[str(i)] for i, check in enumerate(checks)}


@scratch_scope()
def check_without_building(
    logs: DataFrame, violations_path: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Run all twenty mart checks and return a report, writing only the violations.

    Each violation has a ``relation``, the ``VIOLATION_SCHEMA`` columns, and the row's occurrence
    count in ``copies``. Requests are enriched once. The same pass aggregates them for the summary
    and keeps failing rows separate by grouping on their violations.
    """
    checks = mart_checks()

    def build_findings_column(**relations: tuple[Sequence[str], Column]) -> Column:
        """Return a row's violations, or null if none, given (columns, filter) for each relation."""
        violation_structs = [
            F.when(
                row_filter & check.broken,
                _build_violation_struct(relation, check, row_to_json(columns)),
            )
            for relation, (columns, row_filter) in relations.items()
            for check in checks[relation]
        ]
        violation_flags = [
            row_filter & violates_any(checks[name])
            for name, (_, row_filter) in relations.items()
        ]
        return F.when(
            F.greatest(*violation_flags), F.array_compact(F.array(*violation_structs))
        ).alias("findings")

    def check_inputs() -> DataFrame:
        findings = build_findings_column(
            source=(LOG_COLUMNS, F.lit(True)), staged=(STAGED_COLUMNS, F.lit(True))
        )
        invalid_rows = conform_to_log_schema(logs).filter(
            violates_any([*checks["source"], *checks["staged"]])
        )
        return materialize(invalid_rows.select(F.inline_outer(findings)))

    def check_derived() -> DataFrame:
        scored, tail_limits = compute_baselines(logs, thresholds)
        severity_expr = severity("cost_z_score", thresholds)
        enriched = finalize_enrichment(scored, tail_limits).withColumn(
            "severity", severity_expr
        )
        findings = build_findings_column(
            enriched=(ENRICHED_SCHEMA.names, F.lit(True)),
            anomalies=(
                ANOMALY_SCHEMA.names,
                F.col("cost_z_score") >= thresholds.warning_z,
            ),
        )
        totals = materialize(aggregate_request_totals(enriched, findings))
        summary_violations = find_all_violations(
            summarize_from_totals(totals, tail_limits.table), checks["summary"]
        )
        return totals.select(
            F.inline("findings"), F.col("requests").alias("copies")
        ).unionByName(
            summary_violations.withColumn("relation", F.lit("summary")),
            allowMissingColumns=True,
        )

    input_violations, derived_violations = run_concurrently(
        logs.sparkSession, check_inputs, check_derived
    )
    violations = derived_violations.unionByName(
        input_violations, allowMissingColumns=True
    ).fillna({"copies": 1})
    check_keys = [
        (name, check.name, check.column)
        for name, suite in checks.items()
        for check in suite
    ]
    key_expr = F.array("relation", "check_name", "column_name")
    observation = Observation()
    count_exprs = [
        F.sum(F.when(key_expr == F.lit(list(key)), F.col("copies")))
        for key in check_keys
    ]
    observed = violations.observe(observation, F.array(*count_exprs).alias("counts"))
    observed.write.mode("overwrite").parquet(violations_path)
    report_rows = [
        (*key, count or 0, not count)
        for key, count in zip(check_keys, observation.get["counts"])
    ]
    return from_values(logs.sparkSession, report_rows, REPORT_SCHEMA)


def report_checks(
    df: DataFrame, checks: Sequence[Check], violations_path: str
) -> DataFrame:
    """Write violations to ``violations_path`` and return a report with one row per check."""
    violations_table = Table(df.sparkSession, violations_path, VIOLATION_SCHEMA)
    violations_table.replace(find_all_violations(df, checks))
    return summarize_violations(violations_table.read(), checks)


def check_parity(mart: DataFrame, view: DataFrame, differences_path: str) -> DataFrame:
    """Write the rows that differ between a mart and a view, and return a per-service summary."""
    differences = find_mismatched_rows(mart, view)
    differences_table = Table(mart.sparkSession, differences_path, differences.schema)
    differences_table.replace(differences)
    return summarize_parity_by_service(mart, differences_table.read())


def _build_violation_struct(relation: str, check: Check, row_json: Column) -> Column:
    return (
        check.label()
        .withField("relation", F.lit(relation))
        .withField("offending_row", row_json)
    )
