"""Spark SQL for the standard views, which can be stored in a catalog and are evaluated on each read.

The views return the same rows as the DataFrame operators, which collect statistics first and then
shuffle the requests once. A view cannot collect statistics in advance, so it splits skewed services
using counts computed within its own query plan. It also shuffles the requests only once.
"""

from logtally.rules import (
    CLIENT_ERROR_STATUS,
    CRITICAL,
    HEALTHY,
    SERVER_ERROR_STATUS,
    WARNING,
    Thresholds,
)
from logtally.schema import REQUEST_ORDER, STAGED_SCHEMA

SLICE_ROWS = 250_000

# Time bucket key (`stretch`) that preserves a service's request order: one bucket per minute, or per
# log level, status and millisecond of latency if event_time is null. Slices consist of whole buckets.
_TIME_BUCKET_SQL = """struct(
    event_time IS NULL, CAST(event_time AS DATE), hour(event_time), minute(event_time),
    if(event_time IS NULL, struct(
        log_level IS NULL, log_level, http_status IS NULL, http_status,
        response_ms IS NULL, floor(response_ms)
    ), NULL)
)"""

# Binary search of `route` for the last range starting at or before the time bucket; -1 if none.
_TIME_BUCKET_SEARCH_SQL = """aggregate(
    steps, -1, (found, step) -> if(get(route, found + step).opening <= stretch, found + step, found)
)"""


def staged_sql(logs_table: str) -> str:
    columns = (
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in STAGED_SCHEMA
    )
    return f"SELECT {', '.join(columns)} FROM {logs_table}"


def enriched_sql(
    logs_table: str, thresholds: Thresholds, rows_per_slice: int = SLICE_ROWS
) -> str:
    """Return SQL that adds spend, error flags, tail flag, cost score and health label to each request.

    Each service's requests are split into slices of about ``rows_per_slice`` rows. A time bucket is
    assigned to the slice it starts in, and is replicated to any slices that may start within one
    window frame of its end.

    Consecutive buckets with the same slices are merged into ranges (``runs``), which are collected
    into one sorted lookup array per service and day (``routes``). Only services large enough to
    fill a slice have entries, so the lookup is broadcast. The p95 is joined by slice to reuse the
    requests' existing partitioning.
    """
    window_size = thresholds.frame_rows
    rows_per_slice = max(rows_per_slice, window_size)
    order_by = ", ".join(f"{name} NULLS LAST" for name in REQUEST_ORDER)
    return f"""
    WITH {_tail_threshold_ctes(logs_table, thresholds)},
    stretched AS (
        SELECT *, struct(CAST(event_time AS DATE)) AS day, {_TIME_BUCKET_SQL} AS stretch FROM requests
    ),
    stretches AS (
        SELECT service, day, stretch, count(*) AS inside
        FROM stretched GROUP BY service, day, stretch
    ),
    placed AS (
        SELECT *, sum(inside) OVER (PARTITION BY service ORDER BY stretch) AS through FROM stretches
    ),
    runs AS (
        SELECT service, day, min(stretch) AS opening, array_distinct(array(
            (through - inside) DIV {rows_per_slice},
            through DIV {rows_per_slice},
            (through + {window_size - 2}) DIV {rows_per_slice}
        )) AS slices
        FROM placed WHERE through + {window_size - 2} >= {rows_per_slice} GROUP BY ALL
    ),
    routes AS (
        SELECT service, day, sort_array(collect_list(struct(opening, slices))) AS route,
            transform(sequence(length(bin(count(*))) - 1, 0, -1), bit -> shiftleft(1, bit)) AS steps
        FROM runs GROUP BY service, day
    ),
    sliced AS (
        SELECT /*+ BROADCAST(routes) */ service, {", ".join(REQUEST_ORDER)},
            posexplode(coalesce(get(route, {_TIME_BUCKET_SEARCH_SQL}).slices, array(0L))) AS (lent, slice)
        FROM stretched LEFT JOIN routes USING (service, day)
    ),
    slice_limits AS (
        SELECT service, tail_limit, explode(sequence(0L, (total - 1) DIV {rows_per_slice})) AS slice
        FROM (SELECT service, sum(inside) AS total FROM stretches GROUP BY service)
        JOIN tail_limits USING (service)
    ),
    framed AS (
        SELECT *, sum(estimated_cost_usd) OVER frame AS frame_cost,
            try_divide(
                estimated_cost_usd - avg(estimated_cost_usd) OVER frame,
                stddev_samp(estimated_cost_usd) OVER frame
            ) AS z
        FROM sliced
        WINDOW frame AS (PARTITION BY service, slice ORDER BY {order_by} ROWS {window_size - 1} PRECEDING)
    ),
    flagged AS (
        SELECT *, http_status >= {SERVER_ERROR_STATUS} AS is_server_error,
            response_ms > tail_limit AS is_latency_tail,
            if(estimated_cost_usd IS NULL, NULL, coalesce(z > {thresholds.anomaly_z}D, false))
                AS is_cost_anomaly
        FROM framed LEFT JOIN slice_limits USING (service, slice)
        WHERE lent = 0
    )
    SELECT event_time, service.service_name AS service_name, log_level, http_status, response_ms,
        {_round_sql("tail_limit", 2)} AS service_p95_ms,
        estimated_cost_usd,
        {_round_sql("if(is_server_error, estimated_cost_usd, 0D)", 6)} AS wasted_cost_usd,
        {_round_sql("estimated_cost_usd * 1000", 4)} AS cost_per_1k_req_usd,
        {_round_sql(f"frame_cost / {window_size} * 1000", 4)} AS rolling_unit_cost_per_1k_req_usd,
        http_status >= {CLIENT_ERROR_STATUS} AS is_error,
        is_server_error,
        is_latency_tail,
        {_round_sql("z", 2)} AS cost_z_score,
        is_cost_anomaly,
        CASE WHEN is_cost_anomaly AND is_server_error THEN '{CRITICAL}'
            WHEN is_cost_anomaly OR is_latency_tail THEN '{WARNING}'
            ELSE '{HEALTHY}' END AS service_health_status
    FROM flagged
    """


def latency_profile_sql(logs_table: str, thresholds: Thresholds) -> str:
    return f"""
    WITH {_tail_threshold_ctes(logs_table, thresholds)},
    totals AS (
        SELECT service, count(*) AS total_requests,
            avg(response_ms) AS mean, max(response_ms) AS top
        FROM requests GROUP BY service
    )
    SELECT service.service_name, total_requests, {_round_sql("mean", 2)} AS avg_latency_ms,
        {_round_sql("tail_limit", 2)} AS p95_latency_ms, {_round_sql("top", 2)} AS max_latency_ms
    FROM totals LEFT JOIN tail_limits USING (service)
    """


def anomalies_sql(enriched_view: str, thresholds: Thresholds) -> str:
    return f"""
    SELECT event_time, service_name, http_status, estimated_cost_usd, cost_z_score,
        if(cost_z_score >= {thresholds.critical_z}D, '{CRITICAL}', '{WARNING}') AS severity
    FROM {enriched_view} WHERE cost_z_score >= {thresholds.warning_z}D
    """


def summary_sql(enriched_view: str) -> str:
    return f"""
    SELECT service_name, count(*) AS total_requests,
        {_round_sql("avg(response_ms)", 2)} AS avg_latency_ms,
        max(service_p95_ms) AS p95_latency_ms,
        {_round_sql("max(response_ms)", 2)} AS max_latency_ms,
        {_round_sql("sum(estimated_cost_usd)", 6)} AS total_cost_usd,
        {_round_sql("sum(wasted_cost_usd)", 6)} AS wasted_cost_usd,
        {_round_sql("sum(estimated_cost_usd) / count(*) * 1000", 4)} AS unit_cost_per_1k_req_usd,
        {_round_sql("count_if(is_server_error) * 100D / count(*)", 2)} AS server_error_rate_pct,
        count_if(is_cost_anomaly) AS cost_anomaly_count,
        count_if(service_health_status = '{CRITICAL}') AS critical_count
    FROM {enriched_view} GROUP BY service_name
    """


def _tail_threshold_ctes(logs_table: str, thresholds: Thresholds) -> str:
    """Return CTEs for requests with a non-null ``service`` key and each service's exact percentile.

    The log table is referenced only once, so the whole query sees the same files. Latencies are
    counted in histogram bins about 1.6% wide, and only the values in the bins containing the target
    rank are sorted.
    """
    return f"""
    requests AS (SELECT *, struct(service_name) AS service FROM ({staged_sql(logs_table)})),
    latencies AS (
        SELECT service, response_ms, count(*) AS inside,
            floor(asinh(response_ms * 1000) * 64) AS cell
        FROM requests WHERE response_ms IS NOT NULL GROUP BY service, response_ms
    ),
    cells AS (
        SELECT service, cell, sum(inside) AS in_cell,
            sum(sum(inside)) OVER (PARTITION BY service ORDER BY cell) - sum(inside) AS earlier,
            (sum(sum(inside)) OVER (PARTITION BY service) - 1) * {thresholds.tail_quantile}D
                AS place
        FROM latencies GROUP BY service, cell
    ),
    near AS (
        SELECT service, response_ms, place,
            earlier + sum(inside) OVER (PARTITION BY service, cell ORDER BY response_ms) AS through
        FROM latencies JOIN cells USING (service, cell)
        WHERE earlier <= ceil(place) AND floor(place) < earlier + in_cell
    ),
    neighbours AS (
        SELECT service, max(place % 1) AS share,
            min(if(through > floor(place), response_ms, NULL)) AS below,
            min(if(through > ceil(place), response_ms, NULL)) AS above
        FROM near GROUP BY service
    ),
    tail_limits AS (SELECT service, below + (above - below) * share AS tail_limit FROM neighbours)
    """


def _round_sql(expr: str, decimals: int) -> str:
    """Return SQL that matches :func:`logtally.functions.numeric.rounded` bit for bit."""
    scaled_expr = f"abs({expr}) * 1e{decimals}"
    rounded_expr = f"signum({expr}) * floor({scaled_expr} + 0.5D) / 1e{decimals} + 0D"
    return f"if({scaled_expr} < {2**52}D, {rounded_expr}, {expr})"
