-- Value at risk and expected shortfall of the live book over all past days' price moves.
WITH c AS (
    SELECT contract_id, counter_party, code,
        coalesce(list_sum([coalesce(x.delta_cash, 0) FOR x IN leg_marks IF x.category = 'option']), 0) AS d,
        coalesce(list_sum([coalesce(x.gamma_cash, 0) FOR x IN leg_marks IF x.category = 'option']), 0) AS g
    FROM contracts WHERE actual_end_date IS NULL OR actual_end_date > DATE '2021-03-31'
),
q AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY code, day ORDER BY revision DESC, price DESC NULLS LAST, sigma DESC NULLS LAST,
            r DESC NULLS LAST, dividend DESC NULLS LAST) AS rn FROM market_quotes WHERE day <= DATE '2021-03-31'
    ) WHERE rn = 1 AND price > 0
),
mv AS (SELECT code, day, price / lag(price) OVER (PARTITION BY code ORDER BY day) - 1 AS m FROM q),
days AS (SELECT DISTINCT day FROM q WHERE day > (SELECT min(day) FROM q)),
who AS (SELECT counter_party, counter_party AS label, contract_id, code, d, g FROM c WHERE counter_party IS NOT NULL
    UNION ALL SELECT counter_party, NULL, contract_id, code, d, g FROM c),
l AS (
    SELECT w.label, days.day, -sum(w.d * coalesce(m, 0) + w.g * coalesce(m, 0) * coalesce(m, 0) / 2) AS loss
    FROM who w CROSS JOIN days LEFT JOIN mv ON mv.code = w.code AND mv.day = days.day GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY loss DESC, day) AS k, count(*) OVER (PARTITION BY label) AS n FROM l),
f AS (
    SELECT label, max(loss) FILTER (k = ceil(n / 20)) AS var_95, max(loss) FILTER (k = ceil(n / 100)) AS var_99,
        avg(loss) FILTER (k <= ceil(n / 100)) AS shortfall_99, max(loss) FILTER (k = 1) AS worst_loss, max(day) FILTER (k = 1) AS worst_day
    FROM r GROUP BY label
)
SELECT f.label AS counter_party, (SELECT count(*) FROM who WHERE who.label IS NOT DISTINCT FROM f.label) AS n_contracts,
    var_95, var_99, shortfall_99, worst_loss, worst_day
FROM f
