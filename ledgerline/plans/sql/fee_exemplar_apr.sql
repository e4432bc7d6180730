-- An example order at the last use of each other user type's fee structure.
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
bo AS (
    SELECT id AS order_id, funding_provider, product_user_type, terms, principal AS order_principal, time_created
    FROM ord
    WHERE status IN ('R', 'C') AND (DATE '1970-01-01' + CAST(floor((time_payout + 28800000) / 86400000.0) AS INTEGER)) >= DATE '2018-01-01'
      AND funding_provider IS NOT NULL AND NOT contains(funding_provider, 'Y') AND NOT contains(funding_provider, 'R')
),
base AS (
    SELECT DISTINCT bo.*, v.instalment_no, v.interest, v.service_fee, v.broker_fee, v.insurance_fee, v.guarantee_fee, v.guarantee_service_fee, v.security_fee, v.debt_management_fee, v.funding_service_fee
    FROM bo LEFT JOIN valid v ON v.order_id = bo.order_id
),
r AS (SELECT *, CAST(CASE WHEN order_principal <> 0 THEN CAST(((CAST(round(interest * 100) AS HUGEINT) * 10000 * 2 + CAST(round(order_principal * 100) AS HUGEINT)) // (2 * CAST(round(order_principal * 100) AS HUGEINT))) AS DECIMAL(38,0)) * CAST('0.0001' AS DECIMAL(18,4)) END AS DECIMAL(18,4)) AS interest_rate, CAST(CASE WHEN order_principal <> 0 THEN CAST(((CAST(round(service_fee * 100) AS HUGEINT) * 10000 * 2 + CAST(round(order_principal * 100) AS HUGEINT)) // (2 * CAST(round(order_principal * 100) AS HUGEINT))) AS DECIMAL(38,0)) * CAST('0.0001' AS DECIMAL(18,4)) END AS DECIMAL(18,4)) AS service_fee_rate, CAST(CASE WHEN order_principal <> 0 THEN CAST(((CAST(round(broker_fee * 100) AS HUGEINT) * 10000 * 2 + CAST(round(order_principal * 100) AS HUGEINT)) // (2 * CAST(round(order_principal * 100) AS HUGEINT))) AS DECIMAL(38,0)) * CAST('0.0001' AS DECIMAL(18,4)) END AS DECIMAL(18,4)) AS broker_fee_rate, CAST(CASE WHEN order_principal <> 0 THEN CAST(((CAST(round(insurance_fee * 100) AS HUGEINT) * 10000 * 2 + CAST(round(order_principal * 100) AS HUGEINT)) // (2 * CAST(round(order_principal * 100) AS HUGEINT))) AS DECIMAL(38,0)) * CAST('0.0001' AS DECIMAL(18,4)) END AS DECIMAL(18,4)) AS insurance_fee_rate, CAST(CASE WHEN order_principal <> 0 THEN CAST(((CAST(round(guarantee_fee * 100) AS HUGEINT) * 10000 * 2 + CAST(round(order_principal * 100) AS HUGEINT)) // (2 * CAST(round(order_principal * 100) AS HUGEINT))) AS DECIMAL(38,0)) * CAST('0.0001' AS DECIMAL(18,4)) END AS DECIMAL(18,4)) AS guarantee_fee_rate, CAST(CASE WHEN order_principal <> 0 THEN CAST(((CAST(round(guarantee_service_fee * 100) AS HUGEINT) * 10000 * 2 + CAST(round(order_principal * 100) AS HUGEINT)) // (2 * CAST(round(order_principal * 100) AS HUGEINT))) AS DECIMAL(38,0)) * CAST('0.0001' AS DECIMAL(18,4)) END AS DECIMAL(18,4)) AS guarantee_service_fee_rate, CAST(CASE WHEN order_principal <> 0 THEN CAST(((CAST(round(security_fee * 100) AS HUGEINT) * 10000 * 2 + CAST(round(order_principal * 100) AS HUGEINT)) // (2 * CAST(round(order_principal * 100) AS HUGEINT))) AS DECIMAL(38,0)) * CAST('0.0001' AS DECIMAL(18,4)) END AS DECIMAL(18,4)) AS security_fee_rate, CAST(CASE WHEN order_principal <> 0 THEN CAST(((CAST(round(debt_management_fee * 100) AS HUGEINT) * 10000 * 2 + CAST(round(order_principal * 100) AS HUGEINT)) // (2 * CAST(round(order_principal * 100) AS HUGEINT))) AS DECIMAL(38,0)) * CAST('0.0001' AS DECIMAL(18,4)) END AS DECIMAL(18,4)) AS debt_management_fee_rate, CAST(CASE WHEN order_principal <> 0 THEN CAST(((CAST(round(funding_service_fee * 100) AS HUGEINT) * 10000 * 2 + CAST(round(order_principal * 100) AS HUGEINT)) // (2 * CAST(round(order_principal * 100) AS HUGEINT))) AS DECIMAL(38,0)) * CAST('0.0001' AS DECIMAL(18,4)) END AS DECIMAL(18,4)) AS funding_service_fee_rate FROM base WHERE instalment_no IS NOT NULL AND product_user_type IS NOT NULL AND product_user_type NOT IN ('I', 'X', 'M')),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY funding_provider, product_user_type, terms, instalment_no, interest_rate, service_fee_rate, broker_fee_rate, insurance_fee_rate, guarantee_fee_rate, guarantee_service_fee_rate, security_fee_rate, debt_management_fee_rate, funding_service_fee_rate
        ORDER BY time_created DESC, order_id DESC, order_principal DESC, interest DESC NULLS LAST, service_fee DESC NULLS LAST, broker_fee DESC NULLS LAST, insurance_fee DESC NULLS LAST, guarantee_fee DESC NULLS LAST, guarantee_service_fee DESC NULLS LAST, security_fee DESC NULLS LAST, debt_management_fee DESC NULLS LAST, funding_service_fee DESC NULLS LAST
    ) AS rn
    FROM r
)
SELECT funding_provider, product_user_type, terms, instalment_no, interest_rate, service_fee_rate, broker_fee_rate, insurance_fee_rate, guarantee_fee_rate, guarantee_service_fee_rate, security_fee_rate, debt_management_fee_rate, funding_service_fee_rate, make_timestamp(time_created * 1000) AS last_created, order_id, order_principal AS principal, interest, service_fee, broker_fee, insurance_fee, guarantee_fee, guarantee_service_fee, security_fee, debt_management_fee, funding_service_fee
FROM ranked WHERE rn = 1
