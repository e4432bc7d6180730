-- A/B delinquency by instalment, payout month, user type, term, arm and risk flow.
WITH ord AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY time_updated DESC, account_id DESC NULLS LAST, user_id DESC NULLS LAST, order_seq DESC NULLS LAST, status DESC NULLS LAST, funding_provider DESC NULLS LAST, product_user_type DESC NULLS LAST, product_id DESC NULLS LAST, terms DESC NULLS LAST, origin_terms DESC NULLS LAST, principal DESC NULLS LAST, interest DESC NULLS LAST, service_fee DESC NULLS LAST, broker_fee DESC NULLS LAST, insurance_fee DESC NULLS LAST, guarantee_fee DESC NULLS LAST, guarantee_service_fee DESC NULLS LAST, security_fee DESC NULLS LAST, debt_management_fee DESC NULLS LAST, funding_service_fee DESC NULLS LAST, total_credits DESC NULLS LAST, trace_id DESC NULLS LAST, score_set DESC NULLS LAST, score DESC NULLS LAST, rule_hits DESC NULLS LAST, time_created DESC NULLS LAST, time_payout DESC NULLS LAST, dt DESC NULLS LAST) AS rn
        FROM loan_orders WHERE dt = '20210331'
    ) WHERE rn = 1
),
first_loans AS (
    SELECT * FROM ord WHERE order_seq = 1 AND (DATE '1970-01-01' + CAST(floor((time_created + 28800000) / 86400000.0) AS INTEGER)) <= DATE '2021-03-31'
),
valid AS (
    SELECT DISTINCT ON (id) * FROM instalments WHERE status IN ('I', 'C')
),
asg AS (
    SELECT DISTINCT ON (log_id) * FROM tracking_log
    WHERE event_type = 'ab_assignment' AND project_id = 58 AND (DATE '1970-01-01' + CAST(floor((time_created + 28800000) / 86400000.0) AS INTEGER)) > DATE '2020-08-20'
),
o AS (
    SELECT ord.*, a.risk_flow_id FROM ord JOIN loan_accounts a ON a.id = ord.account_id
    WHERE ord.status IN ('R', 'C') AND (DATE '1970-01-01' + CAST(floor((ord.time_payout + 28800000) / 86400000.0) AS INTEGER)) > DATE '2020-08-20' AND a.pop_status IN ('R', 'C')
),
m AS (
    SELECT o.*, s.result, row_number() OVER (PARTITION BY o.id ORDER BY s.time_created, s.log_id) AS rn
    FROM o JOIN asg s ON s.user_id = o.user_id AND (DATE '1970-01-01' + CAST(floor((s.time_created + 28800000) / 86400000.0) AS INTEGER)) = (DATE '1970-01-01' + CAST(floor((o.time_created + 28800000) / 86400000.0) AS INTEGER))
),
ao AS (
    SELECT id AS order_id, strftime((DATE '1970-01-01' + CAST(floor((time_payout + 28800000) / 86400000.0) AS INTEGER)), '%Y-%m') AS payout_month, product_user_type, terms,
        CASE WHEN result = 'T' THEN 'T' ELSE 'F' END AS arm, risk_flow_id, principal AS order_principal
    FROM m WHERE rn = 1
),
r AS (
    SELECT ao.*, v.instalment_no, v.principal, v.extension_times,
        v.overdue_principal_1, v.overdue_principal_3, v.overdue_principal_7, v.overdue_principal_16, v.overdue_principal_31,
        list_filter(v.overdue_log, lambda e: e.overdue_days = 31)[1].order_unpaid_principal AS unpaid, len(list_filter(v.overdue_log, lambda e: e.overdue_days = 31)) > 0 AS has31
    FROM ao JOIN valid v ON v.order_id = ao.order_id
),
g AS (
    SELECT instalment_no, payout_month, product_user_type, terms, arm, risk_flow_id,
        CAST(sum(CASE WHEN extension_times = 0 THEN principal ELSE 0 END) AS DECIMAL(18,2)) AS principal_due,
        CAST(sum(CASE WHEN extension_times = 0 AND instalment_no = 1 THEN overdue_principal_1 ELSE 0 END) AS DECIMAL(18,2)) AS overdue_1,
        CAST(sum(CASE WHEN extension_times = 0 AND instalment_no = 1 THEN overdue_principal_3 ELSE 0 END) AS DECIMAL(18,2)) AS overdue_3,
        CAST(sum(CASE WHEN extension_times = 0 AND instalment_no = 1 THEN overdue_principal_7 ELSE 0 END) AS DECIMAL(18,2)) AS overdue_7,
        CAST(sum(CASE WHEN extension_times = 0 AND instalment_no = 1 THEN overdue_principal_16 ELSE 0 END) AS DECIMAL(18,2)) AS overdue_16,
        CAST(sum(CASE WHEN extension_times = 0 AND instalment_no = 1 THEN overdue_principal_31 ELSE 0 END) AS DECIMAL(18,2)) AS overdue_31,
        CAST(sum(order_principal) AS DECIMAL(18,2)) AS order_principal,
        CAST(sum(coalesce(unpaid, 0)) AS DECIMAL(18,2)) AS unpaid_31,
        count(*) AS n_rows,
        CAST(count_if(has31) AS BIGINT) AS n_overdue
    FROM r GROUP BY ALL
)
SELECT instalment_no, payout_month, product_user_type, terms, arm, risk_flow_id, principal_due,
    overdue_1, overdue_3, overdue_7, overdue_16, overdue_31, order_principal, unpaid_31,
    CAST(CASE WHEN order_principal <> 0 THEN CAST(((CAST(round(unpaid_31 * 100) AS HUGEINT) * 2000000 + CAST(round(order_principal * 100) AS HUGEINT)) // (2 * CAST(round(order_principal * 100) AS HUGEINT))) AS DECIMAL(38,0)) * CAST('0.000001' AS DECIMAL(18,6)) END AS DECIMAL(18,6)) AS ratio, n_rows, n_overdue
FROM g
