-- The views behind the health dashboard; each read computes them from the table as it then is.
CREATE OR REPLACE VIEW ${table}_enriched
COMMENT 'Every request with its spend and health; sixteen columns'
AS ${enriched_logs};

CREATE OR REPLACE VIEW ${table}_health
COMMENT 'Requests, server errors and wasted spend; one row per service and health label'
AS
SELECT service_name,
       service_health_status,
       count(*) AS requests,
       count_if(is_server_error) AS server_errors,
       coalesce(sum(wasted_cost_usd), 0) AS wasted_cost_usd
FROM ${table}_enriched
GROUP BY service_name, service_health_status;
