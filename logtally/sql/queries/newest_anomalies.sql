-- The anomaly report: every unusually dear request, newest first.
SELECT *
FROM cost_anomalies
ORDER BY event_time DESC NULLS LAST, service_name NULLS LAST
