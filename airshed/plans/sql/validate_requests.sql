-- Each request's status and, where that is ok, its country and range.
WITH checked AS {checked_requests}
SELECT request_id, status, country_code, first_day::TIMESTAMP AS dt_from, last_day::TIMESTAMP AS dt_to,
       (last_day - first_day + 1)::INTEGER AS n_days
FROM checked WHERE status = 'ok'
UNION ALL
SELECT request_id, status, NULL, NULL, NULL, NULL FROM checked WHERE status <> 'ok'
