-- The requests that failed on the service's side.
CREATE OR REPLACE TEMPORARY VIEW failed_requests AS
SELECT *
FROM raw_logs
WHERE http_status >= 500
