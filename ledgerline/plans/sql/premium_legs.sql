-- The premium cash leg of every contract.
SELECT contract_id, 1.0::DOUBLE AS quantity, premium_amount AS amount, CASE WHEN contains(lower(contract_type), 'swap') THEN deal_date ELSE begin_date END AS pay_date FROM contracts
