-- Daily spend per resolved channel and app from JSON spend entries.
WITH s AS (
    SELECT *,
        CASE WHEN json_valid(info) THEN TRY_CAST(json_extract_string(info, '$.cost') AS DECIMAL(38,10)) END AS cost
    FROM channel_spend
),
k AS (
    SELECT s.*, c.stat AS stat, c.id IS NOT NULL AS is_campaign
    FROM s LEFT JOIN campaigns c ON CAST(c.id AS VARCHAR) = s.channel_id
    WHERE s.cost IS NOT NULL AND s.channel_id NOT IN ('88001', '88002', '88003')
)
SELECT (DATE '1970-01-01' + CAST(floor((spend_time + 28800000) / 86400000.0) AS INTEGER)) AS day,
    CASE WHEN channel_id = '88004' THEN 'LOAN_PARTNER_X' WHEN is_campaign THEN stat ELSE channel_id END AS channel,
    app_id,
    CAST(sum(cost) AS DECIMAL(18,2)) AS cost
FROM k GROUP BY ALL
