-- Principal due and seven days overdue per registration cohort, over all booked loans of its accounts.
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
),
cmap AS (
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

),
acc AS (
    SELECT
        a.*,
        CASE WHEN a.act_id IS NOT NULL THEN c.stat ELSE a.channel_name END AS ch
    FROM loan_accounts a
    LEFT JOIN campaigns c ON c.id = a.act_id
    WHERE (DATE '1970-01-01' + CAST(floor((a.time_created + 28800000) / 86400000.0) AS INTEGER)) <= DATE '2021-03-31'
),
reg AS (
    SELECT
        acc.id AS account_id,
        (DATE '1970-01-01' + CAST(floor((acc.time_created + 28800000) / 86400000.0) AS INTEGER)) AS reg_day,
        acc.ch AS channel,
        coalesce(acc.ch, 'UNKNOW') AS channel_label,
        CASE WHEN acc.app_id IN (1, 2) THEN acc.app_id END AS business_type,
        coalesce(cmap.category, 'UNKNOW') AS category,
        acc.time_applied, acc.credits_status, acc.time_accepted, acc.first_limit, acc.act_id
    FROM acc LEFT JOIN cmap ON cmap.channel = acc.ch
),
loans AS (
    SELECT id, account_id FROM (
        SELECT id, account_id, status, row_number() OVER (PARTITION BY id ORDER BY time_updated DESC, account_id DESC, status DESC) AS rn
        FROM loan_orders WHERE dt = '20210331'
    ) WHERE rn = 1 AND status IN ('R', 'C')
),
due AS (
    SELECT l.account_id, sum(i.principal) AS due, sum(i.overdue_principal_7) AS overdue
    FROM (SELECT DISTINCT ON (id) * FROM instalments WHERE status IN ('I', 'C')) i JOIN loans l ON l.id = i.order_id
    WHERE (DATE '1970-01-01' + CAST(floor((i.billing_date + 28800000) / 86400000.0) AS INTEGER)) <= DATE '2021-03-24'
    GROUP BY l.account_id
)
SELECT reg_day, category, channel_label AS channel_name, business_type AS app_id, count(*) AS registered_num,
    CAST(coalesce(sum(due), 0) AS DECIMAL(18,2)) AS bill7_principal,
    CAST(coalesce(sum(overdue), 0) AS DECIMAL(18,2)) AS overdue7_principal, '20210331' AS dt
FROM reg LEFT JOIN due USING (account_id)
WHERE business_type IS NOT NULL
GROUP BY reg_day, category, channel_label, business_type
