-- Fees of each account's first order and of its valid instalments 1 and 2.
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
inst AS (
    SELECT order_id,
        sum(CASE WHEN instalment_no = 1 THEN interest + service_fee + broker_fee + insurance_fee + guarantee_fee + guarantee_service_fee + security_fee + debt_management_fee + funding_service_fee END) AS s1,
        CAST(count_if(instalment_no = 1 AND (interest + service_fee + broker_fee + insurance_fee + guarantee_fee + guarantee_service_fee + security_fee + debt_management_fee + funding_service_fee) IS NULL) AS BIGINT) AS n1,
        CAST(count_if(instalment_no = 1) AS BIGINT) AS c1,
        sum(CASE WHEN instalment_no = 2 THEN interest + service_fee + broker_fee + insurance_fee + guarantee_fee + guarantee_service_fee + security_fee + debt_management_fee + funding_service_fee END) AS s2,
        CAST(count_if(instalment_no = 2 AND (interest + service_fee + broker_fee + insurance_fee + guarantee_fee + guarantee_service_fee + security_fee + debt_management_fee + funding_service_fee) IS NULL) AS BIGINT) AS n2,
        CAST(count_if(instalment_no = 2) AS BIGINT) AS c2
    FROM valid GROUP BY order_id
)
SELECT f.id AS order_id, f.account_id, f.funding_provider, f.origin_terms, f.principal,
    CAST(f.interest + f.service_fee + f.broker_fee + f.insurance_fee + f.guarantee_fee + f.guarantee_service_fee + f.security_fee + f.debt_management_fee + f.funding_service_fee AS DECIMAL(18,2)) AS all_fee,
    CAST(CASE WHEN i.c1 > 0 AND i.n1 = 0 THEN i.s1 END AS DECIMAL(18,2)) AS fee_1,
    CAST(CASE WHEN i.c2 > 0 AND i.n2 = 0 THEN i.s2 END AS DECIMAL(18,2)) AS fee_2
FROM first_loans f LEFT JOIN inst i ON i.order_id = f.id
