-- Early-settlement ratio of each autocall observation date.
SELECT contract_id, CAST(i AS INTEGER) AS obs_no, ob_ser_date[i] AS obs_date,
    CASE WHEN maturity <> 0 THEN ((ob_ser_date[i] - begin_date) + (deal_date - end_date)) / maturity::DOUBLE END AS ratio
FROM contracts, range(1, len(ob_ser_date) + 1) t(i)
WHERE option_type IN ('autocall_up', 'autocall_down', 'step_autocall')
