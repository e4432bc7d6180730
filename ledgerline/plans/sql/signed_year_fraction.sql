-- Signed trading-day year fraction from 2021-03-31 to each live contract's expiry.
SELECT c.contract_id, (e.ordinal - a.ordinal) / 250.0 AS years
FROM contracts c LEFT JOIN trading_calendar e ON e.day = c.end_date
LEFT JOIN trading_calendar a ON a.day = DATE '2021-03-31'
WHERE (c.actual_end_date IS NULL OR c.actual_end_date > DATE '2021-03-31')
