-- Option legs of live European digitals and one-touch contracts.
SELECT contract_id, code, actual_not_amt * p_ratio * pos AS quantity,
    CASE WHEN option_type LIKE 'one_touch%' THEN 'one_touch' ELSE 'digital' END AS kind,
    CASE WHEN option_type IN ('digital_call', 'one_touch_up') THEN 'up' ELSE 'down' END AS direction,
    CASE option_type
        WHEN 'digital_call' THEN h_strike_ratio WHEN 'digital_put' THEN l_strike_ratio
        WHEN 'one_touch_up' THEN h_touch_ratio ELSE l_touch_ratio END * initial_s AS level,
    rebate AS payout, end_date AS expiry, deal_date AS delivery
FROM contracts WHERE (actual_end_date IS NULL OR actual_end_date > DATE '2021-03-31') AND option_type IN ('digital_call', 'digital_put', 'one_touch_up', 'one_touch_down')
