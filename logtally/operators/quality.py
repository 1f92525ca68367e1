"""Data quality checks that report failing rows. A condition that evaluates to null is not a violation."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.functions.requests import is_server_error
from logtally.rules import CRITICAL, HEALTHY, WARNING
from logtally.schema import COST, LATENCY, SERVICE

WHOLE_ROW = "*"
REQUIRED_COLUMNS = ("event_time", SERVICE, "http_status", LATENCY, COST)

# Wasted cost is rounded to six decimal places, so costs up to this value may appear as zero.
_MIN_COST = 0.000001

_ROW_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality rule. ``broken`` flags failing rows; if it is None, ``column`` must be unique."""

    name: str
    column: str
    broken: Column | None

    def offending_rows(self, df: DataFrame) -> DataFrame:
        """Return the failing rows or, for a uniqueness check, each duplicate value and its ``count``."""
        if self.broken is not None:
            return df.filter(self.broken)
        value_counts = (
            df.filter(F.col(self.column).isNotNull()).groupBy(self.column).count()
        )
        return value_counts.filter(F.col("count") > 1)

    def label(self) -> Column:
        name = F.lit(self.name)
        column = F.lit(self.column)
        return F.struct(name.alias("check_name"), column.alias("column_name"))

    def tally(self) -> Column:
        """Return an aggregate expression that counts this check's rows in a violations DataFrame."""
        return F.count_if(F.struct("check_name", "column_name") == self.label())


def not_null(column: str) -> Check:
    return Check("not_null", column, F.col(column).isNull())


def unique(column: str) -> Check:
    return Check("unique", column, None)


def accepted_values(column: str, *values: str) -> Check:
    return Check("accepted_values", column, ~F.col(column).isin(*values))


def non_negative(*columns: str) -> Check:
    """Build a single check that fails if any of the columns is negative."""
    any_negative = reduce(or_, (F.col(column) < 0 for column in columns))
    return Check(
        "non_negative", columns[0] if len(columns) == 1 else WHOLE_ROW, any_negative
    )


def known_health_label() -> Check:
    return accepted_values("service_health_status", HEALTHY, WARNING, CRITICAL)


def critical_is_5xx() -> Check:
    """Check that only server errors are labelled CRITICAL."""
    is_critical = F.col("service_health_status") == CRITICAL
    return Check("critical_is_5xx", WHOLE_ROW, is_critical & ~F.col("is_server_error"))


def wasted_cost_matches_status() -> Check:
    """Check that wasted cost is zero for non-5xx requests and nonzero for 5xx above the minimum cost."""
    has_wasted_cost = F.col("wasted_cost_usd") != 0
    is_violation = F.when(~is_server_error(), has_wasted_cost).when(
        is_server_error() & (F.col(COST) > _MIN_COST), ~has_wasted_cost
    )
    return Check("wasted_cost", WHOLE_ROW, is_violation)


def p95_within_max() -> Check:
    return Check(
        "p95_within_max", WHOLE_ROW, F.col("p95_latency_ms") > F.col("max_latency_ms")
    )


def mart_checks() -> dict[str, list[Check]]:
    """Return the twenty mart checks, keyed by relation in build order."""
    enriched_required_columns = (
        "event_time",
        SERVICE,
        "service_health_status",
        "is_server_error",
        "wasted_cost_usd",
    )
    return {
        "source": [not_null(column) for column in REQUIRED_COLUMNS],
        "staged": [non_negative(LATENCY, COST)],
        "enriched": [
            *(not_null(column) for column in enriched_required_columns),
            known_health_label(),
            critical_is_5xx(),
            wasted_cost_matches_status(),
        ],
        "summary": [
            not_null(SERVICE),
            not_null("total_requests"),
            unique(SERVICE),
            p95_within_max(),
        ],
        "anomalies": [
            not_null("severity"),
            accepted_values("severity", WARNING, CRITICAL),
        ],
    }


def raw_row_checks() -> list[Check]:
    """Return the source and staging checks as per-column checks on raw rows."""
    return [*map(not_null, REQUIRED_COLUMNS), non_negative(LATENCY), non_negative(COST)]


def violates_any(checks: Sequence[Check]) -> Column:
    """Return a non-null boolean column that is true if a row fails any of the row-level checks."""
    return F.coalesce(reduce(or_, (check.broken for check in checks)), F.lit(False))


def find_rejected_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row that fails a row-level check once, listing its failures in ``broken_rules``."""
    failed_checks = F.array_compact(
        F.array(*(F.when(check.broken, check.label()) for check in checks))
    )
    return df.filter(violates_any(checks)).withColumn("broken_rules", failed_checks)


def find_row_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per input row and failed row-level check, using a single scan."""
    # With inline instead of inline_outer, Spark would add a filter that builds the array for every row.
    return find_rejected_rows(df, checks).select(
        F.inline_outer("broken_rules"), *df.columns
    )


def row_to_json(columns: Sequence[str]) -> Column:
    """Serialize a row to JSON so that rows with different schemas can be stored together."""
    return F.to_json(F.struct(*columns), _ROW_JSON_OPTIONS)


def find_all_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return row-level and uniqueness violations in one schema, with ``offending_row`` as JSON."""
    row_checks = [check for check in checks if check.broken is not None]
    violation_dfs = [find_row_violations(df, row_checks)] if row_checks else []
    violation_dfs += [
        check.offending_rows(df).select(F.inline(F.array(check.label())), "*")
        for check in checks
        if check.broken is None
    ]

    def to_common_schema(violations: DataFrame) -> DataFrame:
        row_json = row_to_json(violations.columns[2:])
        return violations.select(
            "check_name", "column_name", row_json.alias("offending_row")
        )

    return reduce(DataFrame.unionByName, map(to_common_schema, violation_dfs))


def count_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``violations`` count and ``passed`` flag."""
    return summarize_violations(find_all_violations(df, checks), checks)


def summarize_violations(violations: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Build the :func:`count_violations` summary from precomputed violations."""
    check_counts = [
        check.label().withField("violations", check.tally()) for check in checks
    ]
    aggregated = violations.agg(F.array(*check_counts).alias("lines"))
    return aggregated.select(F.inline("lines")).withColumn(
        "passed", F.col("violations") == 0
    )
