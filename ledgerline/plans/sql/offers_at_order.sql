-- Terms of each booked order's latest offer batch at or before its creation.
WITH ord AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY time_updated DESC, account_id DESC NULLS LAST, user_id DESC NULLS LAST, order_seq DESC NULLS LAST, status DESC NULLS LAST, funding_provider DESC NULLS LAST, product_user_type DESC NULLS LAST, product_id DESC NULLS LAST, terms DESC NULLS LAST, origin_terms DESC NULLS LAST, principal DESC NULLS LAST, interest DESC NULLS LAST, service_fee DESC NULLS LAST, broker_fee DESC NULLS LAST, insurance_fee DESC NULLS LAST, guarantee_fee DESC NULLS LAST, guarantee_service_fee DESC NULLS LAST, security_fee DESC NULLS LAST, debt_management_fee DESC NULLS LAST, funding_service_fee DESC NULLS LAST, total_credits DESC NULLS LAST, trace_id DESC NULLS LAST, score_set DESC NULLS LAST, score DESC NULLS LAST, rule_hits DESC NULLS LAST, time_created DESC NULLS LAST, time_payout DESC NULLS LAST, dt DESC NULLS LAST) AS rn
        FROM loan_orders WHERE dt = '20210331'
    ) WHERE rn = 1
),
first_loans AS (
    SELECT * FROM ord WHERE order_seq = 1 AND (DATE '1970-01-01' + CAST(floor((time_created + 28800000) / 86400000.0) AS INTEGER)) <= DATE '2021-03-31'
),
bo AS (
    SELECT * FROM ord WHERE status IN ('R', 'C') AND time_created >= 1577808000000
),
offers AS (
    SELECT DISTINCT ON (log_id) t.log_id, t.loan_account_id, t.time_created, t.candidate_id
    FROM tracking_log t WHERE t.event_type = 'offer' AND t.time_created >= 1577808000000
),
ot AS (
    SELECT o.loan_account_id, o.time_created, p.terms FROM offers o JOIN fee_products p ON p.id = o.candidate_id
),
latest AS (
    SELECT bo.id AS order_id, max(ot.time_created) AS offer_time
    FROM bo JOIN ot ON ot.loan_account_id = bo.account_id AND ot.time_created <= bo.time_created
    GROUP BY bo.id
),
oao AS (
    SELECT DISTINCT bo.id AS order_id, bo.account_id, bo.time_created AS order_created, l.offer_time, ot.terms AS term,
        bo.total_credits, bo.funding_provider
    FROM bo LEFT JOIN latest l ON l.order_id = bo.id
    LEFT JOIN ot ON ot.loan_account_id = bo.account_id AND ot.time_created = l.offer_time
),
avail AS (
    SELECT o.id AS order_id, (DATE '1970-01-01' + CAST(floor((o.time_payout + 28800000) / 86400000.0) AS INTEGER)) AS payout_day, o.terms, o.principal, o.total_credits, o.funding_provider,
        coalesce(bool_or(x.term = 1), false) AS offered_1,
        coalesce(bool_or(x.term = 3), false) AS offered_3,
        coalesce(bool_or(x.term = 6), false) AS offered_6,
        coalesce(bool_or(x.term = 12), false) AS offered_12
    FROM bo o JOIN oao x ON x.order_id = o.id
    WHERE (DATE '1970-01-01' + CAST(floor((o.time_payout + 28800000) / 86400000.0) AS INTEGER)) BETWEEN DATE '2020-01-01' AND DATE '2021-03-31'
    GROUP BY ALL
),
cls AS (
    SELECT *,
        CASE
            WHEN terms = 1 THEN 'Term_1'
            WHEN terms = 24 THEN 'Term_24'
            WHEN terms IN (3, 6, 12) THEN
                CASE
                    WHEN NOT ((terms = 3 AND offered_3) OR (terms = 6 AND offered_6) OR (terms = 12 AND offered_12)) THEN NULL
                    WHEN CAST(offered_3 AS INT) + CAST(offered_6 AS INT) + CAST(offered_12 AS INT) = 1 THEN 'Absolute_locked'
                    WHEN offered_3 AND offered_6 AND offered_12 THEN 'Unlocked'
                    WHEN NOT offered_3 THEN 'No3'
                    WHEN NOT offered_6 THEN 'No6'
                    ELSE 'No12'
                END
        END AS lock_class,
        CASE WHEN total_credits >= 8000 THEN CASE WHEN offered_3 THEN 'Voluntarily_lower_loan' ELSE 'Normal' END END AS lower_loan
    FROM avail
)
SELECT * FROM oao
