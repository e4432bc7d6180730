-- Remaining observations of live callable contracts with time, accrual, discount and barrier.
WITH qa AS (
    SELECT code, r FROM (
        SELECT *, row_number() OVER (PARTITION BY code ORDER BY day DESC, revision DESC, price DESC NULLS LAST,
            sigma DESC NULLS LAST, r DESC NULLS LAST, dividend DESC NULLS LAST) AS rn
        FROM (SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY code, day ORDER BY revision DESC, price DESC NULLS LAST,
                sigma DESC NULLS LAST, r DESC NULLS LAST, dividend DESC NULLS LAST) AS rn0
            FROM market_quotes) WHERE rn0 = 1 AND day <= DATE '2021-03-31')
    ) WHERE rn = 1
),
c AS (
    SELECT * FROM contracts
    WHERE (actual_end_date IS NULL OR actual_end_date > DATE '2021-03-31') AND option_type IN ('snowball', 'step_snowball', 'note_snowball', 'autocall_up', 'step_autocall')
      AND len(ob_ser_date) > 0
),
o AS (
    SELECT c.contract_id, c.code, c.begin_date, c.initial_s, c.h_touch_ratio, c.option_type,
        CASE WHEN c.option_type IN ('snowball', 'autocall_up') THEN 0.0 ELSE coalesce(c.rebate3, 0.0) END AS step,
        len(c.ob_ser_date) AS n, i - 1 AS k, list_sort(c.ob_ser_date)[i] AS obs_date
    FROM c, range(1, len(c.ob_ser_date) + 1) t(i)
),
f AS (
    SELECT *, max(CASE WHEN obs_date > DATE '2021-03-31' THEN k END) OVER (PARTITION BY contract_id) AS any_after FROM o
),
kept AS (
    SELECT f.*, (e.ordinal - a.ordinal) / 250.0 AS t
    FROM f LEFT JOIN trading_calendar e ON e.day = f.obs_date LEFT JOIN trading_calendar a ON a.day = DATE '2021-03-31'
    WHERE obs_date > DATE '2021-03-31' OR (any_after IS NULL AND k = n - 1)
)
SELECT kept.contract_id, CAST(k AS INTEGER) AS k, obs_date, t,
    t - coalesce(lag(t) OVER (PARTITION BY kept.contract_id ORDER BY k), 0.0) AS gap,
    (obs_date - begin_date) / 365.0 AS accrual,
    exp(-qa.r * CASE WHEN option_type LIKE '%snowball' THEN (obs_date - DATE '2021-03-31') / 365.0 ELSE t END) AS discount,
    initial_s * (h_touch_ratio + k * step) AS barrier
FROM kept LEFT JOIN qa ON qa.code = kept.code
