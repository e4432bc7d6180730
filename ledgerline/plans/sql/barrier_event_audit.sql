-- First knock-out and knock-in day of each snowball contract by closing prices, against the book.
WITH q AS (
    SELECT code, day, price FROM (
        SELECT *, row_number() OVER (PARTITION BY code, day ORDER BY revision DESC, price DESC NULLS LAST, sigma DESC NULLS LAST, r DESC NULLS LAST, dividend DESC NULLS LAST) AS rn FROM market_quotes
    ) WHERE rn = 1 AND price IS NOT NULL
),
c AS (
    SELECT *, list_sort(ob_ser_date) AS observed, least(DATE '2021-03-31', end_date, actual_end_date) AS until,
        CASE WHEN option_type = 'snowball' THEN 0 ELSE coalesce(rebate3, 0) END AS step
    FROM contracts WHERE option_type IN ('snowball', 'step_snowball', 'note_snowball')
),
o AS (
    SELECT contract_id, min(day) AS knock_out_day FROM c JOIN q USING (code)
    WHERE day > begin_date AND day <= until AND list_contains(observed, day)
        AND price >= initial_s * (h_touch_ratio + (list_position(observed, day) - 1) * step)
    GROUP BY contract_id
),
i AS (
    SELECT c.contract_id, min(day) AS knock_in_day FROM c JOIN q USING (code) LEFT JOIN o ON o.contract_id = c.contract_id
    WHERE day > begin_date AND day <= until AND price <= initial_s * l_touch_ratio
        AND (knock_out_day IS NULL OR day < knock_out_day)
    GROUP BY c.contract_id
)
SELECT contract_id, code, knock_out_day, knock_in_day,
    knock_out_day IS NOT NULL AND (actual_end_date IS NULL OR actual_end_date > DATE '2021-03-31') AS missed_knock_out,
    knock_in_day IS DISTINCT FROM knock_in_date AS knock_in_differs
FROM c LEFT JOIN o USING (contract_id) LEFT JOIN i USING (contract_id)
