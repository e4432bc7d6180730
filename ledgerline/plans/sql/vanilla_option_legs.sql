-- Option legs of live European and American calls and puts.
SELECT contract_id, code, actual_not_amt / initial_s * pos AS quantity,
    CASE WHEN option_type LIKE 'european%' THEN 'european' ELSE 'american' END AS exercise,
    CASE WHEN option_type LIKE '%call' THEN 'call' ELSE 'put' END AS "right",
    CASE WHEN option_type LIKE '%call' THEN h_strike_ratio ELSE l_strike_ratio END * initial_s AS strike,
    end_date AS expiry, deal_date AS delivery
FROM contracts WHERE (actual_end_date IS NULL OR actual_end_date > DATE '2021-03-31') AND option_type IN ('european_call', 'european_put', 'american_call', 'american_put')
