-- Observation days of live range accruals with closes known by the valuation day.
WITH ra AS (SELECT * FROM contracts WHERE option_type = 'range_accrual' AND (actual_end_date IS NULL OR actual_end_date > DATE '2021-03-31')),
days AS (
    SELECT contract_id, code, begin_date AS day FROM ra
    UNION
    SELECT ra.contract_id, ra.code, c.day FROM ra JOIN trading_calendar c
        ON c.is_trading AND c.day > ra.begin_date AND c.day <= ra.end_date
),
q AS (
    SELECT code, day, price FROM (
        SELECT *, row_number() OVER (
            PARTITION BY code, day
            ORDER BY revision DESC, price DESC NULLS LAST, sigma DESC NULLS LAST, r DESC NULLS LAST, dividend DESC NULLS LAST
        ) AS rn
        FROM market_quotes
    ) WHERE rn = 1
)
SELECT d.contract_id, d.day, CASE WHEN d.day <= DATE '2021-03-31' THEN q.price END AS price
FROM days d LEFT JOIN q ON q.code = d.code AND q.day = d.day
