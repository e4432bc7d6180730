-- Cumulative loans and fees per registration month, category and months since registration.
WITH ord AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY time_updated DESC, account_id DESC NULLS LAST, user_id DESC NULLS LAST, order_seq DESC NULLS LAST, status DESC NULLS LAST, funding_provider DESC NULLS LAST, product_user_type DESC NULLS LAST, product_id DESC NULLS LAST, terms DESC NULLS LAST, origin_terms DESC NULLS LAST, principal DESC NULLS LAST, interest DESC NULLS LAST, service_fee DESC NULLS LAST, broker_fee DESC NULLS LAST, insurance_fee DESC NULLS LAST, guarantee_fee DESC NULLS LAST, guarantee_service_fee DESC NULLS LAST, security_fee DESC NULLS LAST, debt_management_fee DESC NULLS LAST, funding_service_fee DESC NULLS LAST, total_credits DESC NULLS LAST, trace_id DESC NULLS LAST, score_set DESC NULLS LAST, score DESC NULLS LAST, rule_hits DESC NULLS LAST, time_created DESC NULLS LAST, time_payout DESC NULLS LAST, dt DESC NULLS LAST) AS rn
        FROM loan_orders WHERE dt = '20210331'
    ) WHERE rn = 1
),
a AS (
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
r AS (
    SELECT account_id, category, strftime(reg_day, '%Y-%m') AS reg_month, year(reg_day) * 12 + month(reg_day) AS m0 FROM reg
),
lent AS (
    SELECT r.*, o.principal, coalesce(o.interest, 0) + coalesce(o.service_fee, 0) + coalesce(o.broker_fee, 0) + coalesce(o.insurance_fee, 0) + coalesce(o.guarantee_fee, 0) + coalesce(o.guarantee_service_fee, 0) + coalesce(o.security_fee, 0) + coalesce(o.debt_management_fee, 0) + coalesce(o.funding_service_fee, 0) AS fees,
        greatest(0, year(paid) * 12 + month(paid) - m0) AS month_no
    FROM r JOIN (SELECT *, (DATE '1970-01-01' + CAST(floor((time_payout + 28800000) / 86400000.0) AS INTEGER)) AS paid FROM ord WHERE status IN ('R', 'C')) o USING (account_id)
    WHERE paid <= DATE '2021-03-31'
),
grid AS (
    SELECT reg_month, category, m0, count(*) AS accounts, unnest(range(0, 2021 * 12 + 3 - m0 + 1)) AS month_no
    FROM r GROUP BY reg_month, category, m0
),
t AS (
    SELECT g.reg_month, g.category, CAST(g.month_no AS INTEGER) AS month_no, g.accounts,
        count(DISTINCT l.account_id) AS borrowers, count(l.account_id) AS loans,
        CAST(coalesce(sum(l.principal), 0) AS DECIMAL(18,2)) AS principal, CAST(coalesce(sum(l.fees), 0) AS DECIMAL(18,2)) AS fees
    FROM grid g LEFT JOIN lent l ON l.reg_month = g.reg_month AND l.category = g.category AND l.month_no <= g.month_no
    GROUP BY ALL
)
SELECT *, CAST(CAST((CAST(fees * 100 AS HUGEINT) * 20000 + CAST(accounts * 100 AS HUGEINT)) // (2 * CAST(accounts * 100 AS HUGEINT)) AS DECIMAL(38,0)) * CAST('0.0001' AS DECIMAL(18,4)) AS DECIMAL(18,4)) AS fees_per_account FROM t
