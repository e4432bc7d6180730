-- Premium and exercise-fee legs of contracts settled by 2021-03-31.
SELECT contract_id, 'premium' AS category, 1.0::DOUBLE AS quantity, premium_amount AS amount, CASE WHEN contains(lower(contract_type), 'swap') THEN deal_date ELSE begin_date END AS pay_date
FROM contracts WHERE actual_end_date <= DATE '2021-03-31'
UNION ALL
SELECT contract_id, 'exercise_fee', 1.0::DOUBLE, exercise_fee, deal_date
FROM contracts WHERE actual_end_date <= DATE '2021-03-31'
