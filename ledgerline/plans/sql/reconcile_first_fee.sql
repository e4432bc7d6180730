-- First-period fee totals against the observed one-term rate.
WITH prod AS (
    SELECT * FROM fee_products
    WHERE enabled = 'T' AND json_valid(detailed_fee_rate_conf) AND json_type(detailed_fee_rate_conf) = 'ARRAY'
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
pick AS (SELECT product_id, min(period) AS period FROM sched GROUP BY product_id),
pf AS (
    SELECT s.product_id, p.provider_code, p.terms, s.period, CAST(s.service_fee_rate + s.guarantee_fee_rate + s.security_fee_rate + s.insurance_fee_rate + s.debt_management_fee_rate AS DECIMAL(18,8)) AS fee
    FROM sched s JOIN pick k ON k.product_id = s.product_id AND k.period = s.period
    JOIN fee_products p ON p.id = s.product_id
)
SELECT pf.product_id, pf.fee, coalesce(round(pf.fee, 3) = p.observed_rate_1, false) AS match_1
FROM pf JOIN fee_products p ON p.id = pf.product_id
