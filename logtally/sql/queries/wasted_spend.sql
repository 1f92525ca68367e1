-- Wasted spend per service and status. Needs the views of the folder next to this one.
SELECT service_name, http_status, failed_requests, wasted_cost_usd
FROM waste_by_status
