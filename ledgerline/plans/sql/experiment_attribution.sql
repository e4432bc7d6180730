-- The user's first A/B assignment of project 58 on each order's creation day.
WITH ord AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY time_updated DESC, account_id DESC NULLS LAST, user_id DESC NULLS LAST, order_seq DESC NULLS LAST, status DESC NULLS LAST, funding_provider DESC NULLS LAST, product_user_type DESC NULLS LAST, product_id DESC NULLS LAST, terms DESC NULLS LAST, origin_terms DESC NULLS LAST, principal DESC NULLS LAST, interest DESC NULLS LAST, service_fee DESC NULLS LAST, broker_fee DESC NULLS LAST, insurance_fee DESC NULLS LAST, guarantee_fee DESC NULLS LAST, guarantee_service_fee DESC NULLS LAST, security_fee DESC NULLS LAST, debt_management_fee DESC NULLS LAST, funding_service_fee DESC NULLS LAST, total_credits DESC NULLS LAST, trace_id DESC NULLS LAST, score_set DESC NULLS LAST, score DESC NULLS LAST, rule_hits DESC NULLS LAST, time_created DESC NULLS LAST, time_payout DESC NULLS LAST, dt DESC NULLS LAST) AS rn
        FROM loan_orders WHERE dt = '20210331'
    ) WHERE rn = 1
),
first_loans AS (
    SELECT * FROM ord WHERE order_seq = 1 AND (DATE '1970-01-01' + CAST(floor((time_created + 28800000) / 86400000.0) AS INTEGER)) <= DATE '2021-03-31'
),
asg AS (
    SELECT DISTINCT ON (log_id) * FROM tracking_log
    WHERE event_type = 'ab_assignment' AND project_id = 58
      AND (DATE '1970-01-01' + CAST(floor((time_created + 28800000) / 86400000.0) AS INTEGER)) > DATE '2020-08-20'
),
o AS (SELECT * FROM ord WHERE (DATE '1970-01-01' + CAST(floor((time_created + 28800000) / 86400000.0) AS INTEGER)) > DATE '2020-08-20'),
m AS (
    SELECT o.id AS order_id, o.user_id, a.log_id, a.result,
        row_number() OVER (PARTITION BY o.id ORDER BY a.time_created, a.log_id) AS rn
    FROM o JOIN asg a ON a.user_id = o.user_id AND (DATE '1970-01-01' + CAST(floor((a.time_created + 28800000) / 86400000.0) AS INTEGER)) = (DATE '1970-01-01' + CAST(floor((o.time_created + 28800000) / 86400000.0) AS INTEGER))
)
SELECT order_id, user_id, log_id, CASE WHEN result = 'T' THEN 'T' ELSE 'F' END AS arm FROM m WHERE rn = 1
