-- Registration cohort funnel within 1 to 30 day horizons.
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
ord AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY time_updated DESC, account_id DESC NULLS LAST, user_id DESC NULLS LAST, order_seq DESC NULLS LAST, status DESC NULLS LAST, funding_provider DESC NULLS LAST, product_user_type DESC NULLS LAST, product_id DESC NULLS LAST, terms DESC NULLS LAST, origin_terms DESC NULLS LAST, principal DESC NULLS LAST, interest DESC NULLS LAST, service_fee DESC NULLS LAST, broker_fee DESC NULLS LAST, insurance_fee DESC NULLS LAST, guarantee_fee DESC NULLS LAST, guarantee_service_fee DESC NULLS LAST, security_fee DESC NULLS LAST, debt_management_fee DESC NULLS LAST, funding_service_fee DESC NULLS LAST, total_credits DESC NULLS LAST, trace_id DESC NULLS LAST, score_set DESC NULLS LAST, score DESC NULLS LAST, rule_hits DESC NULLS LAST, time_created DESC NULLS LAST, time_payout DESC NULLS LAST, dt DESC NULLS LAST) AS rn
        FROM loan_orders WHERE dt = '20210331'
    ) WHERE rn = 1
),
first_loans AS (
    SELECT * FROM ord WHERE order_seq = 1 AND (DATE '1970-01-01' + CAST(floor((time_created + 28800000) / 86400000.0) AS INTEGER)) <= DATE '2021-03-31'
),
x AS (
    SELECT reg.*, f.id IS NOT NULL AS has_loan, coalesce(f.principal, 0) AS principal, (DATE '1970-01-01' + CAST(floor((f.time_payout + 28800000) / 86400000.0) AS INTEGER)) AS pay_day
    FROM reg LEFT JOIN first_loans f ON f.account_id = reg.account_id
),
per_account AS (
    SELECT account_id, any_value(reg_day) AS reg_day, any_value(category) AS category,
        any_value(channel_label) AS channel_label, any_value(business_type) AS business_type,
        any_value(time_applied) AS time_applied, any_value(credits_status) AS credits_status,
        any_value(time_accepted) AS time_accepted,
        bool_or(has_loan) AS has_loan,
        sum(principal) AS principal,
        bool_or(has_loan AND coalesce(pay_day >= reg_day AND pay_day <= reg_day + 0, false)) AS b_1, sum(CASE WHEN coalesce(pay_day >= reg_day AND pay_day <= reg_day + 0, false) THEN principal END) AS p_1,
        bool_or(has_loan AND coalesce(pay_day >= reg_day AND pay_day <= reg_day + 2, false)) AS b_3, sum(CASE WHEN coalesce(pay_day >= reg_day AND pay_day <= reg_day + 2, false) THEN principal END) AS p_3,
        bool_or(has_loan AND coalesce(pay_day >= reg_day AND pay_day <= reg_day + 6, false)) AS b_7, sum(CASE WHEN coalesce(pay_day >= reg_day AND pay_day <= reg_day + 6, false) THEN principal END) AS p_7,
        bool_or(has_loan AND coalesce(pay_day >= reg_day AND pay_day <= reg_day + 29, false)) AS b_30, sum(CASE WHEN coalesce(pay_day >= reg_day AND pay_day <= reg_day + 29, false) THEN principal END) AS p_30
    FROM x GROUP BY account_id
)
SELECT reg_day, category, channel_label, business_type,
    count(*) AS registered,
    count(time_applied) AS applied,
    CAST(count_if(coalesce((DATE '1970-01-01' + CAST(floor((time_applied + 28800000) / 86400000.0) AS INTEGER)) >= reg_day AND (DATE '1970-01-01' + CAST(floor((time_applied + 28800000) / 86400000.0) AS INTEGER)) <= reg_day + 0, false)) AS BIGINT) AS applied_1,
    CAST(count_if(coalesce((DATE '1970-01-01' + CAST(floor((time_applied + 28800000) / 86400000.0) AS INTEGER)) >= reg_day AND (DATE '1970-01-01' + CAST(floor((time_applied + 28800000) / 86400000.0) AS INTEGER)) <= reg_day + 2, false)) AS BIGINT) AS applied_3,
    CAST(count_if(coalesce((DATE '1970-01-01' + CAST(floor((time_applied + 28800000) / 86400000.0) AS INTEGER)) >= reg_day AND (DATE '1970-01-01' + CAST(floor((time_applied + 28800000) / 86400000.0) AS INTEGER)) <= reg_day + 6, false)) AS BIGINT) AS applied_7,
    CAST(count_if(coalesce((DATE '1970-01-01' + CAST(floor((time_applied + 28800000) / 86400000.0) AS INTEGER)) >= reg_day AND (DATE '1970-01-01' + CAST(floor((time_applied + 28800000) / 86400000.0) AS INTEGER)) <= reg_day + 14, false)) AS BIGINT) AS applied_15,
    CAST(count_if(coalesce((DATE '1970-01-01' + CAST(floor((time_applied + 28800000) / 86400000.0) AS INTEGER)) >= reg_day AND (DATE '1970-01-01' + CAST(floor((time_applied + 28800000) / 86400000.0) AS INTEGER)) <= reg_day + 29, false)) AS BIGINT) AS applied_30,
    CAST(count_if(coalesce(credits_status = 'A', false)) AS BIGINT) AS approved,
    CAST(count_if(coalesce(credits_status = 'A', false) AND coalesce((DATE '1970-01-01' + CAST(floor((time_accepted + 28800000) / 86400000.0) AS INTEGER)) >= reg_day AND (DATE '1970-01-01' + CAST(floor((time_accepted + 28800000) / 86400000.0) AS INTEGER)) <= reg_day + 0, false)) AS BIGINT) AS approved_1,
    CAST(count_if(coalesce(credits_status = 'A', false) AND coalesce((DATE '1970-01-01' + CAST(floor((time_accepted + 28800000) / 86400000.0) AS INTEGER)) >= reg_day AND (DATE '1970-01-01' + CAST(floor((time_accepted + 28800000) / 86400000.0) AS INTEGER)) <= reg_day + 2, false)) AS BIGINT) AS approved_3,
    CAST(count_if(coalesce(credits_status = 'A', false) AND coalesce((DATE '1970-01-01' + CAST(floor((time_accepted + 28800000) / 86400000.0) AS INTEGER)) >= reg_day AND (DATE '1970-01-01' + CAST(floor((time_accepted + 28800000) / 86400000.0) AS INTEGER)) <= reg_day + 6, false)) AS BIGINT) AS approved_7,
    CAST(count_if(coalesce(credits_status = 'A', false) AND coalesce((DATE '1970-01-01' + CAST(floor((time_accepted + 28800000) / 86400000.0) AS INTEGER)) >= reg_day AND (DATE '1970-01-01' + CAST(floor((time_accepted + 28800000) / 86400000.0) AS INTEGER)) <= reg_day + 29, false)) AS BIGINT) AS approved_30,
    CAST(count_if(has_loan) AS BIGINT) AS borrowed,
    CAST(count_if(b_1) AS BIGINT) AS borrowed_1,
    CAST(count_if(b_3) AS BIGINT) AS borrowed_3,
    CAST(count_if(b_7) AS BIGINT) AS borrowed_7,
    CAST(count_if(b_30) AS BIGINT) AS borrowed_30,
    CAST(coalesce(sum(principal), 0) AS DECIMAL(18,2)) AS principal,
    CAST(coalesce(sum(p_1), 0) AS DECIMAL(18,2)) AS principal_1,
    CAST(coalesce(sum(p_3), 0) AS DECIMAL(18,2)) AS principal_3,
    CAST(coalesce(sum(p_7), 0) AS DECIMAL(18,2)) AS principal_7,
    CAST(coalesce(sum(p_30), 0) AS DECIMAL(18,2)) AS principal_30
FROM per_account GROUP BY reg_day, category, channel_label, business_type
