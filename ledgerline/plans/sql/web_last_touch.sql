-- Latest eligible web sign-up per phone number with its campaign's channel and category.
WITH w AS (
    SELECT DISTINCT ON (log_id) *
    FROM tracking_log
    WHERE event_type = 'web_signup'
),
e AS (
    SELECT *
    FROM w
    WHERE sdk_type IN ('I', 'R', 'S', 'W', 'L', 'J', 'B', 'X', 'A', 'U', 'C', 'M', 'P', 'G', 'T', 'N', 'F')
      AND (DATE '1970-01-01' + CAST(floor((time_updated + 28800000) / 86400000.0) AS INTEGER)) <= DATE '2021-03-31'
),
l AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY mobile ORDER BY time_updated DESC, log_id DESC) AS rn FROM e
    ) WHERE rn = 1
)
SELECT
    l.mobile,
    l.log_id,
    (DATE '1970-01-01' + CAST(floor((l.time_updated + 28800000) / 86400000.0) AS INTEGER)) AS day,
    l.act_id,
    c.stat AS channel,
    CASE
        WHEN starts_with(c.stat, 'seek') OR starts_with(c.stat, 'find') THEN 'SEM_H5'
        WHEN c.ads_type = 'I' THEN '信息流'
        ELSE 'H5'
    END AS category,
    CASE WHEN l.sdk_type IN ('N', 'F') THEN 2 ELSE 1 END AS app
FROM l
LEFT JOIN campaigns c ON c.id = l.act_id
