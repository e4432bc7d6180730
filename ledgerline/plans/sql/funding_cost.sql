-- Funding cost of each first loan: principal times a rate by funding source and term.
WITH ord AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY time_updated DESC, account_id DESC NULLS LAST, user_id DESC NULLS LAST, order_seq DESC NULLS LAST, status DESC NULLS LAST, funding_provider DESC NULLS LAST, product_user_type DESC NULLS LAST, product_id DESC NULLS LAST, terms DESC NULLS LAST, origin_terms DESC NULLS LAST, principal DESC NULLS LAST, interest DESC NULLS LAST, service_fee DESC NULLS LAST, broker_fee DESC NULLS LAST, insurance_fee DESC NULLS LAST, guarantee_fee DESC NULLS LAST, guarantee_service_fee DESC NULLS LAST, security_fee DESC NULLS LAST, debt_management_fee DESC NULLS LAST, funding_service_fee DESC NULLS LAST, total_credits DESC NULLS LAST, trace_id DESC NULLS LAST, score_set DESC NULLS LAST, score DESC NULLS LAST, rule_hits DESC NULLS LAST, time_created DESC NULLS LAST, time_payout DESC NULLS LAST, dt DESC NULLS LAST) AS rn
        FROM loan_orders WHERE dt = '20210331'
    ) WHERE rn = 1
),
first_loans AS (
    SELECT * FROM ord WHERE order_seq = 1 AND (DATE '1970-01-01' + CAST(floor((time_created + 28800000) / 86400000.0) AS INTEGER)) <= DATE '2021-03-31'
)
SELECT id AS order_id,
    CAST(coalesce(principal, 0) * CASE
        WHEN funding_provider IS NULL THEN 0
        WHEN funding_provider = 'Y' THEN CASE origin_terms WHEN 3 THEN 0.0235 WHEN 6 THEN 0.0413 WHEN 12 THEN 0.0777 ELSE 0 END
        ELSE CASE origin_terms WHEN 3 THEN 0.01795 WHEN 6 THEN 0.0359 WHEN 12 THEN 0.0718 ELSE 0 END
    END AS DECIMAL(18,5)) AS cost
FROM first_loans
