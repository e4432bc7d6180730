-- State and acceptance of every contract in the book.
SELECT contract_id, option_type, code, state, accepted, CASE WHEN NOT accepted THEN 'unknown_type' END AS reason FROM (
SELECT contract_id, option_type, code,
    CASE WHEN (actual_end_date IS NULL OR actual_end_date > DATE '2021-03-31') THEN 'live' ELSE 'settled' END AS state,
    NOT ((actual_end_date IS NULL OR actual_end_date > DATE '2021-03-31') AND option_type NOT IN ('european_call', 'european_put', 'american_call', 'american_put', 'digital_call', 'digital_put', 'one_touch_up', 'one_touch_down', 'call_spread', 'put_spread', 'knock_out_call', 'knock_out_participating', 'knock_out_put', 'double_knock_out', 'participating_call', 'ladder_call', 'terminal_barrier_call', 'terminal_barrier_put', 'risk_reversal', 'range_digital', 'snowball', 'step_snowball', 'note_snowball', 'autocall_up', 'autocall_down', 'step_autocall', 'airbag', 'range_accrual')) AS accepted
FROM contracts
) s
