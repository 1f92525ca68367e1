"""SQL fragments shared by the report queries (DuckDB dialect)."""

from logtally.schema import LOG_COLUMNS, REQUEST_ORDER, STAGED_COLUMNS

LOG_COLUMNS_SQL = ", ".join(LOG_COLUMNS)
STAGED_COLUMNS_SQL = ", ".join(STAGED_COLUMNS)

LOGS_WITH_BATCHES = f"(SELECT {LOG_COLUMNS_SQL} FROM raw_logs UNION ALL SELECT {LOG_COLUMNS_SQL} FROM log_batches)"
LOGS_WITH_LEGACY = (
    f"(SELECT {STAGED_COLUMNS_SQL} FROM raw_logs UNION ALL FROM legacy_logs)"
)

PRICE = "(cpu_utilization * 5e-6 + memory_utilization * 2e-6 + response_ms * 1e-6)"
WASTED_COST = "CASE WHEN http_status >= 500 THEN estimated_cost_usd ELSE 0 END"
LEVEL = """CASE WHEN http_status IN (400, 404) THEN 'WARN' WHEN http_status = 500 THEN 'ERROR'
    WHEN http_status = 503 THEN 'CRITICAL' ELSE 'INFO' END"""


def percentile(column: str, quantile: float) -> str:
    """Build an aggregate expression for an exact percentile with linear interpolation."""
    sorted_values = f"list_sort(list({column}) FILTER ({column} IS NOT NULL))"
    position = f"((count({column}) - 1) * {quantile}::DOUBLE)"
    lower, upper = (
        f"{sorted_values}[{round_fn}({position})::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * ({position} - floor({position})))"


def with_percentiles(logs: str) -> str:
    """Build a subquery that adds each service's ``p95`` and ``p99`` latency to ``logs``."""
    return f"""(
        SELECT logs.*, p95, p99
        FROM {logs} logs JOIN (
            SELECT service_name, {percentile("response_ms", 0.95)} AS p95,
                {percentile("response_ms", 0.99)} AS p99
            FROM {logs} GROUP BY service_name
        ) limits ON logs.service_name IS NOT DISTINCT FROM limits.service_name
    )"""


def with_cost_scores(
    logs: str, frame_rows: int = 50, order: str = ", ".join(REQUEST_ORDER)
) -> str:
    """Build a subquery that adds rolling cost statistics, z-score, anomaly flag and severity."""
    return f"""(
        SELECT *, (estimated_cost_usd - frame_mean) / nullif(frame_std, 0) AS z,
            round(z, 2) + 0 AS cost_z_score,
            if(estimated_cost_usd IS NULL, NULL, coalesce(z > 3, false)) AS is_cost_anomaly,
            if(cost_z_score >= 3, 'CRITICAL', if(cost_z_score >= 2, 'WARNING', 'NORMAL'))
                AS severity,
            round(frame_sum * 20, 4) + 0 AS rolling_unit_cost_per_1k_req_usd
        FROM (
            SELECT *, len(costs) AS frame_rows, list_sum(costs) AS frame_sum,
                list_avg(costs) AS frame_mean, list_stddev_samp(costs) AS frame_std
            FROM (
                SELECT *, list(estimated_cost_usd) OVER (
                    PARTITION BY service_name ORDER BY {order} ROWS {frame_rows - 1} PRECEDING
                ) AS costs
                FROM {logs}
            )
        )
    )"""


def with_health_labels(logs: str, order: str = ", ".join(REQUEST_ORDER)) -> str:
    """Extend the :func:`with_cost_scores` subquery with the tail latency flag and health label."""
    return f"""(
        SELECT *, round(p95, 2) AS service_p95_ms, response_ms > p95 AS is_latency_tail,
            if(z > 3 AND http_status >= 500, 'CRITICAL',
                if(z > 3 OR is_latency_tail, 'WARNING', 'HEALTHY')) AS service_health_status
        FROM {with_cost_scores(with_percentiles(logs), order=order)}
    )"""


def _extract_json_string(key: str) -> str:
    return f"if(json_type(body, '$.{key}') = 'VARCHAR', body ->> '$.{key}', NULL)"


def _extract_json_number(key: str) -> str:
    text = f"(body ->> '$.{key}')"
    is_numeric = rf"regexp_full_match({text}, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')"
    return f"if({is_numeric} AND isfinite(TRY_CAST({text} AS DOUBLE)), TRY_CAST({text} AS DOUBLE), NULL)"


DECODED_MESSAGES = rf"""(
    SELECT message_id, received_at, body, body IS NOT NULL AS is_object,
        if(regexp_full_match(stamp,
                '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?'),
            TRY_CAST(regexp_extract(stamp, '.*T[\d:.]*') AS TIMESTAMP) - to_minutes(coalesce(
                TRY_CAST(zone[1:3] AS INT) * 60 + TRY_CAST(zone[1] || zone[5:6] AS INT), 0)),
            NULL) AS sent_time,
        {_extract_json_string("service_name")} AS service_name,
        {_extract_json_string("log_level")} AS log_level,
        if(status = floor(status), TRY_CAST(status AS INT), NULL) AS http_status,
        {_extract_json_number("response_ms")} AS response_ms,
        {_extract_json_number("cpu_utilization")} AS cpu_utilization,
        {_extract_json_number("memory_utilization")} AS memory_utilization,
        {_extract_json_number("estimated_cost_usd")} AS estimated_cost_usd
    FROM (
        SELECT *, if(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT', payload, NULL) AS body,
            {_extract_json_string("timestamp")} AS stamp, regexp_extract(stamp, '[+-]\d\d:\d\d$') AS zone,
            {_extract_json_number("http_status")} AS status
        FROM log_payloads
    )
)"""

VALIDATED_MESSAGES = f"""(
    SELECT *,
        CASE WHEN NOT is_object THEN NULL
            WHEN sent_time IS NULL AND json_exists(body, '$.timestamp') THEN 'timestamp'
            {" ".join(f"WHEN {key} IS NULL THEN '{key}'" for key in LOG_COLUMNS[1:])}
        END AS bad_key,
        is_object AND bad_key IS NULL AS is_valid,
        if(is_valid, coalesce(sent_time, received_at), NULL) AS event_time
    FROM {DECODED_MESSAGES}
)"""

VALID_EVENTS = f"(SELECT message_id, received_at, {LOG_COLUMNS_SQL} FROM {VALIDATED_MESSAGES} WHERE is_valid)"
