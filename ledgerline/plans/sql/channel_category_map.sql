-- One category per channel over classified app activations and latest web sign-ups.
WITH a AS (
    SELECT DISTINCT ON (log_id) * FROM tracking_log WHERE event_type = 'app_activation'
),
app_rows AS (
    SELECT
        channel,
        CASE
            WHEN contains(upper(channel), 'APP_STORE') OR channel = 'orchard' THEN 'IOS'
            WHEN starts_with(upper(channel), 'LOAN_SEEKSEM') OR starts_with(upper(channel), 'LOAN_FINDSEM')
                 OR starts_with(channel, 'LOAN_QUICKS') THEN 'SEM_ANDROID'
            ELSE 'ANDROID'
        END AS category
    FROM a
    WHERE channel IS NOT NULL AND time_first_access IS NOT NULL
      AND sdk_type IN ('I', 'R', 'S', 'W', 'L', 'J', 'B', 'X', 'A', 'U', 'C', 'M', 'P', 'G', 'T', 'N', 'F')
      AND (DATE '1970-01-01' + CAST(floor((time_created + 28800000) / 86400000.0) AS INTEGER)) <= DATE '2021-03-31'
),
w AS (
    SELECT DISTINCT ON (log_id) * FROM tracking_log WHERE event_type = 'web_signup'
),
e AS (
    SELECT * FROM w
    WHERE sdk_type IN ('I', 'R', 'S', 'W', 'L', 'J', 'B', 'X', 'A', 'U', 'C', 'M', 'P', 'G', 'T', 'N', 'F')
      AND (DATE '1970-01-01' + CAST(floor((time_updated + 28800000) / 86400000.0) AS INTEGER)) <= DATE '2021-03-31'
),
l AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY mobile ORDER BY time_updated DESC, log_id DESC) AS rn FROM e
    ) WHERE rn = 1
),
web_rows AS (
    SELECT
        c.stat AS channel,
        CASE
            WHEN starts_with(c.stat, 'seek') OR starts_with(c.stat, 'find') THEN 'SEM_H5'
            WHEN c.ads_type = 'I' THEN '信息流'
            ELSE 'H5'
        END AS category
    FROM l LEFT JOIN campaigns c ON c.id = l.act_id
),
u AS (
    SELECT * FROM app_rows UNION ALL SELECT * FROM web_rows
)
SELECT
    channel,
    CASE
        WHEN channel = 'LOAN_PARTNER_X' THEN 'THIRD_PARTY'
        WHEN channel = 'hw_store' THEN 'ANDROID'
        ELSE min(category)
    END AS category
FROM u
WHERE channel IS NOT NULL
GROUP BY channel
