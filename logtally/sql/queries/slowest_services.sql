-- The latency report: every service's profile, slowest first.
SELECT *
FROM latency_profile
ORDER BY p95_latency_ms DESC NULLS LAST, service_name NULLS LAST
