"""Row-level expressions for request cost, log level, error class and wasted cost."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtally.functions.numeric import as_column, rounded
from logtally.rules import (
    CLIENT_ERROR_STATUS,
    DEFAULT_LEVEL,
    SERVER_ERROR_STATUS,
    STATUS_LEVELS,
    FailureRule,
    CostRates,
)


def list_price(rates: CostRates = CostRates()) -> Column:
    """Return a request's unrounded cost, based on CPU, memory and response time."""
    return (
        F.col("cpu_utilization") * rates.cpu
        + F.col("memory_utilization") * rates.memory
        + F.col("response_ms") * rates.latency
    )


def request_cost(rates: CostRates = CostRates()) -> Column:
    """Return the request cost as logged: in USD, rounded to six decimal places."""
    return rounded(list_price(rates), 6)


def status_log_level(status: Column | str = "http_status") -> Column:
    """Map an HTTP status code to its log level."""
    level = F.lit(DEFAULT_LEVEL)
    for code, level_name in STATUS_LEVELS.items():
        level = F.when(as_column(status) == code, level_name).otherwise(level)
    return level


def is_error() -> Column:
    """Return whether the status is a client or server error; null if the status is null."""
    return F.col("http_status") >= CLIENT_ERROR_STATUS


def is_server_error() -> Column:
    """Return whether the status is a server error; null if the status is null."""
    return F.col("http_status") >= SERVER_ERROR_STATUS


def is_client_error() -> Column:
    """Return whether the status is a client error; null if the status is null."""
    return is_error() & ~is_server_error()


def wasted_cost() -> Column:
    """Return the request cost for server errors, and 0 for all other requests."""
    return F.when(is_server_error(), F.col("estimated_cost_usd")).otherwise(0.0)


def cost_per_1k(cost: Column | str, request_count: Column | int = 1) -> Column:
    """Return the cost per 1,000 requests, given the total cost of ``request_count`` requests."""
    return F.try_divide(as_column(cost), F.lit(request_count)) * 1000.0


def is_failing(rule: FailureRule = FailureRule()) -> Column:
    """Return whether a period's ``requests`` and ``server_errors`` meet the failure thresholds."""
    errors = F.col("server_errors")
    return (errors >= rule.min_errors) & (errors >= F.col("requests") * rule.min_share)
