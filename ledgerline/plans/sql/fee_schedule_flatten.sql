-- Enabled products' JSON fee schedules, one row per distinct period element.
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
)
SELECT product_id, provider_id, period, principal_percent, service_fee_rate, guarantee_fee_rate, security_fee_rate, interest_fee_rate, insurance_fee_rate, debt_management_fee_rate FROM sched
