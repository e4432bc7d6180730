-- Inclusive trading-day and calendar-day year fractions to expiry, floored at zero.
SELECT c.contract_id, greatest(0.0, (e.ordinal - a.ordinal + 1) / 250.0) AS trading_years,
    greatest(0.0, ((c.end_date - DATE '2021-03-31') + 1) / 365.0) AS calendar_years
FROM contracts c LEFT JOIN trading_calendar e ON e.day = c.end_date
LEFT JOIN trading_calendar a ON a.day = DATE '2021-03-31'
WHERE (c.actual_end_date IS NULL OR c.actual_end_date > DATE '2021-03-31')
