-- Per booked order: valid instalments whose fee amounts differ from the configured schedule.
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
prod AS (
    SELECT * FROM fee_products
    WHERE json_valid(detailed_fee_rate_conf) AND json_type(detailed_fee_rate_conf) = 'ARRAY'
),
el AS (
    SELECT id AS product_id, provider_id, unnest(json_extract(detailed_fee_rate_conf, '$[*]')) AS el FROM prod
),
sched AS (
    SELECT DISTINCT product_id, provider_id,
        CAST(TRY_CAST(json_extract_string(el, '$.index') AS DECIMAL(18,0)) AS INTEGER) AS period,
        TRY_CAST(json_extract_string(el, '$.principalPercent') AS DECIMAL(18,8)) AS principal_percent,
        TRY_CAST(json_extract_string(el, '$.serviceFeeRate') AS DECIMAL(18,8)) AS service_fee_rate,
        TRY_CAST(json_extract_string(el, '$.guaranteeFeeRate') AS DECIMAL(18,8)) AS guarantee_fee_rate,
        TRY_CAST(json_extract_string(el, '$.securityFeeRate') AS DECIMAL(18,8)) AS security_fee_rate,
        TRY_CAST(json_extract_string(el, '$.interestFeeRate') AS DECIMAL(18,8)) AS interest_fee_rate,
        TRY_CAST(json_extract_string(el, '$.insuranceFeeRate') AS DECIMAL(18,8)) AS insurance_fee_rate,
        TRY_CAST(json_extract_string(el, '$.debtManagementFeeRate') AS DECIMAL(18,8)) AS debt_management_fee_rate
    FROM el
    WHERE TRY_CAST(json_extract_string(el, '$.index') AS DECIMAL(18,0)) IS NOT NULL
),
bo AS (SELECT id AS order_id, product_id, principal FROM ord WHERE status IN ('R', 'C')),
rows AS (
    SELECT o.order_id, o.product_id, v.id AS instalment_id,
        CASE WHEN v.service_fee IS NOT NULL AND CAST(round(s.service_fee_rate * o.principal, 2) AS DECIMAL(18,2)) IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN v.guarantee_fee IS NOT NULL AND CAST(round(s.guarantee_fee_rate * o.principal, 2) AS DECIMAL(18,2)) IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN v.security_fee IS NOT NULL AND CAST(round(s.security_fee_rate * o.principal, 2) AS DECIMAL(18,2)) IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN v.interest IS NOT NULL AND CAST(round(s.interest_fee_rate * o.principal, 2) AS DECIMAL(18,2)) IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN v.insurance_fee IS NOT NULL AND CAST(round(s.insurance_fee_rate * o.principal, 2) AS DECIMAL(18,2)) IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN v.debt_management_fee IS NOT NULL AND CAST(round(s.debt_management_fee_rate * o.principal, 2) AS DECIMAL(18,2)) IS NOT NULL THEN 1 ELSE 0 END AS compared,
        CASE WHEN v.service_fee IS NOT NULL AND CAST(round(s.service_fee_rate * o.principal, 2) AS DECIMAL(18,2)) IS NOT NULL AND v.service_fee <> CAST(round(s.service_fee_rate * o.principal, 2) AS DECIMAL(18,2)) THEN 1 ELSE 0 END + CASE WHEN v.guarantee_fee IS NOT NULL AND CAST(round(s.guarantee_fee_rate * o.principal, 2) AS DECIMAL(18,2)) IS NOT NULL AND v.guarantee_fee <> CAST(round(s.guarantee_fee_rate * o.principal, 2) AS DECIMAL(18,2)) THEN 1 ELSE 0 END + CASE WHEN v.security_fee IS NOT NULL AND CAST(round(s.security_fee_rate * o.principal, 2) AS DECIMAL(18,2)) IS NOT NULL AND v.security_fee <> CAST(round(s.security_fee_rate * o.principal, 2) AS DECIMAL(18,2)) THEN 1 ELSE 0 END + CASE WHEN v.interest IS NOT NULL AND CAST(round(s.interest_fee_rate * o.principal, 2) AS DECIMAL(18,2)) IS NOT NULL AND v.interest <> CAST(round(s.interest_fee_rate * o.principal, 2) AS DECIMAL(18,2)) THEN 1 ELSE 0 END + CASE WHEN v.insurance_fee IS NOT NULL AND CAST(round(s.insurance_fee_rate * o.principal, 2) AS DECIMAL(18,2)) IS NOT NULL AND v.insurance_fee <> CAST(round(s.insurance_fee_rate * o.principal, 2) AS DECIMAL(18,2)) THEN 1 ELSE 0 END + CASE WHEN v.debt_management_fee IS NOT NULL AND CAST(round(s.debt_management_fee_rate * o.principal, 2) AS DECIMAL(18,2)) IS NOT NULL AND v.debt_management_fee <> CAST(round(s.debt_management_fee_rate * o.principal, 2) AS DECIMAL(18,2)) THEN 1 ELSE 0 END AS mismatched
    FROM bo o LEFT JOIN valid v ON v.order_id = o.order_id
    LEFT JOIN sched s ON s.product_id = o.product_id AND s.period = v.instalment_no
)
SELECT order_id, product_id, count(DISTINCT instalment_id) AS n_instalments,
    CAST(coalesce(sum(compared), 0) AS BIGINT) AS n_compared, CAST(coalesce(sum(mismatched), 0) AS BIGINT) AS n_mismatch,
    product_id NOT IN (SELECT product_id FROM sched) AS unconfigured
FROM rows GROUP BY order_id, product_id
