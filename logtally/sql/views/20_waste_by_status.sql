-- What each kind of failure has cost each service.
CREATE OR REPLACE TEMPORARY VIEW waste_by_status AS
SELECT service_name,
       http_status,
       count(*) AS failed_requests,
       sum(estimated_cost_usd) AS wasted_cost_usd
FROM failed_requests
GROUP BY service_name, http_status
