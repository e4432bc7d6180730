-- First and last period fee totals per enabled product and their checks.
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
lo AS (SELECT product_id, min(period) AS period FROM sched GROUP BY product_id),
hi AS (SELECT product_id, max(period) AS period FROM sched GROUP BY product_id),
lf AS (SELECT s.product_id, s.period, CAST(s.service_fee_rate + s.guarantee_fee_rate + s.security_fee_rate + s.insurance_fee_rate + s.debt_management_fee_rate AS DECIMAL(18,8)) AS fee FROM sched s JOIN hi USING (product_id, period)),
ff AS (SELECT s.product_id, s.period, CAST(s.service_fee_rate + s.guarantee_fee_rate + s.security_fee_rate + s.insurance_fee_rate + s.debt_management_fee_rate AS DECIMAL(18,8)) AS fee FROM sched s JOIN lo USING (product_id, period))
SELECT lf.product_id, p.provider_code, p.terms, lf.period AS last_index, lf.fee AS last_fee,
    ff.period AS first_index, ff.fee AS first_fee,
    coalesce(round(lf.fee, 3) = p.observed_rate_1, false) AS match_1, coalesce(round(lf.fee, 3) = p.observed_rate_3, false) AS match_3, coalesce(round(lf.fee, 3) = p.observed_rate_6, false) AS match_6, coalesce(round(lf.fee, 3) = p.observed_rate_12, false) AS match_12,
    coalesce(round(ff.fee, 3) = p.observed_rate_1, false) AS first_match
FROM lf JOIN ff ON ff.product_id = lf.product_id JOIN fee_products p ON p.id = lf.product_id
