-- Principal that rolls from each overdue stage to the next, per due month and funding provider.
WITH ord AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY time_updated DESC, account_id DESC NULLS LAST, user_id DESC NULLS LAST, order_seq DESC NULLS LAST, status DESC NULLS LAST, funding_provider DESC NULLS LAST, product_user_type DESC NULLS LAST, product_id DESC NULLS LAST, terms DESC NULLS LAST, origin_terms DESC NULLS LAST, principal DESC NULLS LAST, interest DESC NULLS LAST, service_fee DESC NULLS LAST, broker_fee DESC NULLS LAST, insurance_fee DESC NULLS LAST, guarantee_fee DESC NULLS LAST, guarantee_service_fee DESC NULLS LAST, security_fee DESC NULLS LAST, debt_management_fee DESC NULLS LAST, funding_service_fee DESC NULLS LAST, total_credits DESC NULLS LAST, trace_id DESC NULLS LAST, score_set DESC NULLS LAST, score DESC NULLS LAST, rule_hits DESC NULLS LAST, time_created DESC NULLS LAST, time_payout DESC NULLS LAST, dt DESC NULLS LAST) AS rn
        FROM loan_orders WHERE dt = '20210331'
    ) WHERE rn = 1
),
inst AS (SELECT DISTINCT ON (id) * FROM instalments WHERE status IN ('I', 'C') AND extension_times = 0),
stages(stage, next_stage) AS (VALUES (0, 1), (1, 3), (3, 7), (7, 16), (16, 31), (31, 61), (61, 91)),
r AS (
    SELECT (DATE '1970-01-01' + CAST(floor((i.billing_date + 28800000) / 86400000.0) AS INTEGER)) AS due, o.funding_provider, i.principal,
        list_transform(coalesce(i.overdue_log, []), lambda e: e.overdue_days) AS reached
    FROM inst i JOIN ord o ON o.id = i.order_id AND o.status IN ('R', 'C')
),
s AS (
    SELECT strftime(due, '%Y-%m') AS due_month, funding_provider, stage, next_stage, principal,
        list_contains(reached, next_stage) AS rolled
    FROM r CROSS JOIN stages
    WHERE (stage = 0 OR list_contains(reached, stage)) AND due + next_stage <= DATE '2021-03-31'
),
g AS (
    SELECT due_month, funding_provider, stage, next_stage, count(*) AS n_stage,
        CAST(count_if(rolled) AS BIGINT) AS n_next, CAST(sum(principal) AS DECIMAL(18,2)) AS principal_stage,
        CAST(sum(CASE WHEN rolled THEN principal ELSE 0 END) AS DECIMAL(18,2)) AS principal_next
    FROM s GROUP BY ALL
)
SELECT *, CAST(CASE WHEN principal_stage <> 0 THEN CAST((CAST(principal_next * 100 AS HUGEINT) * 2000000 + CAST(principal_stage * 100 AS HUGEINT)) // (2 * CAST(principal_stage * 100 AS HUGEINT)) AS DECIMAL(38,0)) * CAST('0.000001' AS DECIMAL(18,6)) END AS DECIMAL(18,6)) AS roll_rate
FROM g
