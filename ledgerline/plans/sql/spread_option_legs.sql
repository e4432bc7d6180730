-- Option legs of live call and put spreads.
SELECT contract_id, code, actual_not_amt / initial_s * pos AS quantity,
    CASE WHEN option_type = 'call_spread' THEN 'call' ELSE 'put' END AS "right",
    l_strike_ratio * initial_s AS strike_low, h_strike_ratio * initial_s AS strike_high,
    end_date AS expiry, deal_date AS delivery
FROM contracts WHERE (actual_end_date IS NULL OR actual_end_date > DATE '2021-03-31') AND option_type IN ('call_spread', 'put_spread')
