-- 31-day delinquency of both experiment arms per user type and term, with a 95% confidence interval.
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
due AS (
    SELECT order_id, bool_or(len(list_filter(coalesce(overdue_log, []), lambda e: e.overdue_days = 31)) > 0) AS bad
    FROM valid
    WHERE instalment_no = 1 AND extension_times = 0 AND (DATE '1970-01-01' + CAST(floor((billing_date + 28800000) / 86400000.0) AS INTEGER)) + 31 <= DATE '2021-03-31'
    GROUP BY order_id
),
g AS (
    SELECT product_user_type, terms, CAST(count_if(result = 'T') AS BIGINT) AS n_t,
        CAST(count_if(result = 'T' AND bad) AS BIGINT) AS bad_t,
        CAST(count_if(result IS DISTINCT FROM 'T') AS BIGINT) AS n_f,
        CAST(count_if(result IS DISTINCT FROM 'T' AND bad) AS BIGINT) AS bad_f
    FROM m JOIN due ON due.order_id = m.id WHERE rn = 1 GROUP BY ALL
),
r AS (SELECT *, bad_t / nullif(n_t, 0) AS rate_t, bad_f / nullif(n_f, 0) AS rate_f FROM g),
e AS (SELECT *, 1.96 * sqrt(rate_t * (1 - rate_t) / n_t + rate_f * (1 - rate_f) / n_f) AS margin FROM r)
SELECT * EXCLUDE (margin), rate_t - rate_f AS diff, rate_t - rate_f - margin AS low, rate_t - rate_f + margin AS high FROM e
