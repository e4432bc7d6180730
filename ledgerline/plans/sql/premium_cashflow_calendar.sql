-- Premium and exercise-fee cash flows per payment day and counterparty.
WITH legs AS (
    SELECT contract_id, counter_party, CASE WHEN contains(lower(contract_type), 'swap') THEN deal_date ELSE begin_date END AS pay_date, premium_amount AS premium, NULL::DOUBLE AS fee FROM contracts
    UNION ALL
    SELECT contract_id, counter_party, deal_date, NULL::DOUBLE, exercise_fee FROM contracts
    WHERE actual_end_date <= DATE '2021-03-31'
)
SELECT pay_date, counter_party, coalesce(sum(premium), 0.0) AS premium, coalesce(sum(fee), 0.0) AS exercise_fee,
    count(DISTINCT contract_id) AS n_contracts
FROM legs GROUP BY pay_date, counter_party
