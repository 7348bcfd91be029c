-- The requests with their parsed bounds and status.
WITH parsed AS (
    SELECT request_id, city, kind, country_code,
           CASE WHEN date_from IS NULL THEN requested_at::DATE - 30
                WHEN regexp_full_match(date_from, '\d{8}|\d{4}-\d{2}-\d{2}')
                THEN try_strptime(date_from, ['%d%m%Y', '%Y-%m-%d'])::DATE END AS first_day,
           CASE WHEN date_to IS NULL THEN requested_at::DATE
                WHEN regexp_full_match(date_to, '\d{8}|\d{4}-\d{2}-\d{2}')
                THEN try_strptime(date_to, ['%d%m%Y', '%Y-%m-%d'])::DATE END AS last_day
    FROM fetch_requests LEFT JOIN cities USING (city)
)
SELECT *, CASE WHEN kind IS NULL OR kind NOT IN ('pollution', 'weather') THEN 'bad_kind'
               WHEN country_code IS NULL THEN 'unknown_city'
               WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_date'
               WHEN first_day > last_day THEN 'reversed'
               ELSE 'ok' END AS status
FROM parsed
