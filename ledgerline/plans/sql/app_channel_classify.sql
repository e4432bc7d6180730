-- Qualifying app activations with their first-level category and app (UTC+8 days, run day 2021-03-31).
WITH t AS (
    SELECT DISTINCT ON (log_id) *
    FROM tracking_log
    WHERE event_type = 'app_activation'
)
SELECT
    log_id,
    (DATE '1970-01-01' + CAST(floor((time_created + 28800000) / 86400000.0) AS INTEGER)) AS day,
    ad_id,
    channel,
    CASE
        WHEN contains(upper(channel), 'APP_STORE') OR channel = 'orchard' THEN 'IOS'
        WHEN starts_with(upper(channel), 'LOAN_SEEKSEM') OR starts_with(upper(channel), 'LOAN_FINDSEM')
             OR starts_with(channel, 'LOAN_QUICKS') THEN 'SEM_ANDROID'
        ELSE 'ANDROID'
    END AS category,
    CASE WHEN sdk_type IN ('N', 'F') THEN 2 ELSE 1 END AS app
FROM t
WHERE channel IS NOT NULL
  AND time_first_access IS NOT NULL
  AND sdk_type IN ('I', 'R', 'S', 'W', 'L', 'J', 'B', 'X', 'A', 'U', 'C', 'M', 'P', 'G', 'T', 'N', 'F')
  AND (DATE '1970-01-01' + CAST(floor((time_created + 28800000) / 86400000.0) AS INTEGER)) <= DATE '2021-03-31'
