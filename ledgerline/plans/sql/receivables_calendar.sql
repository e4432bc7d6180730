-- Unpaid principal and fees of booked loans per due month and funding provider, overdue amounts apart.
WITH ord AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY time_updated DESC, account_id DESC NULLS LAST, user_id DESC NULLS LAST, order_seq DESC NULLS LAST, status DESC NULLS LAST, funding_provider DESC NULLS LAST, product_user_type DESC NULLS LAST, product_id DESC NULLS LAST, terms DESC NULLS LAST, origin_terms DESC NULLS LAST, principal DESC NULLS LAST, interest DESC NULLS LAST, service_fee DESC NULLS LAST, broker_fee DESC NULLS LAST, insurance_fee DESC NULLS LAST, guarantee_fee DESC NULLS LAST, guarantee_service_fee DESC NULLS LAST, security_fee DESC NULLS LAST, debt_management_fee DESC NULLS LAST, funding_service_fee DESC NULLS LAST, total_credits DESC NULLS LAST, trace_id DESC NULLS LAST, score_set DESC NULLS LAST, score DESC NULLS LAST, rule_hits DESC NULLS LAST, time_created DESC NULLS LAST, time_payout DESC NULLS LAST, dt DESC NULLS LAST) AS rn
        FROM loan_orders WHERE dt = '20210331'
    ) WHERE rn = 1
),
inst AS (SELECT DISTINCT ON (id) * FROM instalments WHERE status = 'I'),
r AS (
    SELECT i.order_id, (DATE '1970-01-01' + CAST(floor((i.billing_date + 28800000) / 86400000.0) AS INTEGER)) AS due, o.funding_provider, i.principal,
        coalesce(i.interest, 0) + coalesce(i.service_fee, 0) + coalesce(i.broker_fee, 0) + coalesce(i.insurance_fee, 0) + coalesce(i.guarantee_fee, 0) + coalesce(i.guarantee_service_fee, 0) + coalesce(i.security_fee, 0) + coalesce(i.debt_management_fee, 0) + coalesce(i.funding_service_fee, 0) AS fees
    FROM inst i JOIN ord o ON o.id = i.order_id AND o.status IN ('R', 'C')
)
SELECT strftime(due, '%Y-%m') AS due_month, funding_provider, due < DATE '2021-03-31' AS overdue,
    count(DISTINCT order_id) AS n_orders, count(*) AS n_instalments,
    CAST(sum(principal) AS DECIMAL(18,2)) AS principal, CAST(sum(fees) AS DECIMAL(18,2)) AS fees
FROM r GROUP BY ALL
