"""Build the three marts and validate them with twenty data quality checks.

source -> staged -> enriched -> summary
                             -> anomalies
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.anomalies import list_anomalies
from logtally.operators.enrichment import enrich
from logtally.operators.health import summarize_services
from logtally.operators.quality import (
    Check,
    raw_row_checks,
    violates_any,
    mart_checks,
    find_rejected_rows,
)
from logtally.operators.staging import stage, conform_to_log_schema
from logtally.plans.checks import REPORT_SCHEMA, VIOLATION_SCHEMA, run_checks
from logtally.plans.views import STAGED_VIEW
from logtally.rules import Thresholds
from logtally.scale.parallel import run_concurrently
from logtally.schema import (
    ANOMALY_SCHEMA,
    ENRICHED_SCHEMA,
    INT,
    LONG,
    SUMMARY_SCHEMA,
    STRING,
    build_schema,
)
from logtally.sources.scratch import scratch_scope
from logtally.sources.tables import DayPartitionedTable, Table

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

_STEP_SCHEMA = build_schema(
    relation=STRING, outcome=STRING, row_count=LONG, failed_checks=INT
)


@dataclass(frozen=True)
class Marts:
    """The mart tables and their build reports, stored under one folder."""

    spark: SparkSession
    folder: str

    @property
    def enriched(self) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.spark, f"{self.folder}/enriched", ENRICHED_SCHEMA
        )

    @property
    def summary(self) -> Table:
        return Table(self.spark, f"{self.folder}/summary", SUMMARY_SCHEMA)

    @property
    def anomalies(self) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.spark, f"{self.folder}/anomalies", ANOMALY_SCHEMA
        )

    @property
    def step_report(self) -> Table:
        return Table(self.spark, f"{self.folder}/step_report", _STEP_SCHEMA)

    @property
    def check_report(self) -> Table:
        return Table(self.spark, f"{self.folder}/check_report", REPORT_SCHEMA)

    @property
    def quarantine_path(self) -> str:
        return f"{self.folder}/quarantine"

    def violations(self, relation: str) -> Table:
        """Return the table of violations from the latest validation of ``relation``."""
        return Table(
            self.spark, f"{self.folder}/violations/{relation}", VIOLATION_SCHEMA
        )


@dataclass(frozen=True)
class BuildStepResult:
    """Build result for one relation. ``row_count`` is None if the step was skipped."""

    relation: str
    row_count: int | None = None
    violations: dict[Check, int] = field(default_factory=dict)

    @property
    def failed_checks(self) -> int | None:
        return (
            None if self.row_count is None else sum(map(bool, self.violations.values()))
        )

    @property
    def outcome(self) -> str:
        if self.row_count is None:
            return SKIPPED
        return FAILED if self.failed_checks else PASSED


@scratch_scope()
def build_marts(
    logs: DataFrame, marts: Marts, thresholds: Thresholds = Thresholds()
) -> list[BuildStepResult]:
    """Build and validate each relation in order, overwriting existing marts, and write the reports.

    Relations downstream of a failed check are skipped. Check failures are reported in the returned
    step results rather than raised.
    """
    checks = mart_checks()
    steps = {relation: BuildStepResult(relation) for relation in checks}

    def validate(relation: str, df: DataFrame) -> bool:
        check_results = run_checks(
            df, checks[relation], marts.violations(relation).path
        )
        steps[relation] = BuildStepResult(relation, *check_results)
        return steps[relation].outcome == PASSED

    def write_and_validate(relation: str, table: Table, df: DataFrame) -> bool:
        table.replace(df)
        return validate(relation, table.read())

    def build_staged_view() -> bool:
        staged = stage(logs)
        staged.createOrReplaceTempView(STAGED_VIEW)
        return validate("staged", staged)

    def build_enriched_mart() -> bool:
        return write_and_validate("enriched", marts.enriched, enrich(logs, thresholds))

    if (
        validate("source", conform_to_log_schema(logs))
        and build_staged_view()
        and build_enriched_mart()
    ):
        enriched = marts.enriched.read()
        run_concurrently(
            marts.spark,
            lambda: write_and_validate(
                "summary", marts.summary, summarize_services(enriched)
            ),
            lambda: write_and_validate(
                "anomalies", marts.anomalies, list_anomalies(enriched, thresholds)
            ),
        )
    _write_reports(marts, list(steps.values()))
    return list(steps.values())


def build_marts_with_quarantine(
    logs: DataFrame, marts: Marts, thresholds: Thresholds = Thresholds()
) -> list[BuildStepResult]:
    """Quarantine rows that fail the raw row checks and build the marts from the valid rows."""
    logs = conform_to_log_schema(logs)
    checks = raw_row_checks()
    find_rejected_rows(logs, checks).write.mode("overwrite").parquet(
        marts.quarantine_path
    )
    return build_marts(logs.filter(~violates_any(checks)), marts, thresholds)


def _write_reports(marts: Marts, steps: list[BuildStepResult]) -> None:
    step_rows = [
        (step.relation, step.outcome, step.row_count, step.failed_checks)
        for step in steps
    ]
    check_rows = [
        (step.relation, check.name, check.column, violation_count, violation_count == 0)
        for step in steps
        for check, violation_count in step.violations.items()
    ]
    run_concurrently(
        marts.spark,
        lambda: marts.step_report.replace_with_values(step_rows),
        lambda: marts.check_report.replace_with_values(check_rows),
    )
