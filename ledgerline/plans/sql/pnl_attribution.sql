-- Change in each contract's value since its report before, split into price, volatility, rate and time.
WITH rep AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY report_day, contract_id ORDER BY revision DESC, report_id DESC) AS rn FROM risk_reports
    ) WHERE rn = 1
),
q AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY code, day ORDER BY revision DESC, price DESC NULLS LAST, sigma DESC NULLS LAST,
            r DESC NULLS LAST, dividend DESC NULLS LAST) AS rn FROM market_quotes
    ) WHERE rn = 1 AND price > 0
),
days AS (
    SELECT c.code, d.report_day, max(q.day) AS day
    FROM (SELECT DISTINCT code FROM contracts) c, (SELECT DISTINCT report_day FROM risk_reports) d, q
    WHERE q.code = c.code AND q.day <= d.report_day GROUP BY ALL
),
m AS (SELECT days.code, report_day, price, sigma, r FROM days JOIN q ON q.code = days.code AND q.day = days.day),
full_rep AS (
    SELECT rep.*, m.price, m.sigma, m.r, t.ordinal
    FROM rep LEFT JOIN (SELECT contract_id, max(code) AS code FROM contracts GROUP BY 1) c ON c.contract_id = rep.contract_id
    LEFT JOIN m ON m.code = c.code AND m.report_day = rep.report_day
    LEFT JOIN trading_calendar t ON t.day = rep.report_day
),
pairs AS (
    SELECT a.*, b.report_day AS prev_day, b.value AS v0, b.delta_cash AS d0, b.gamma_cash AS g0, b.vega AS ve0, b.rho AS rh0, b.theta AS th0,
        a.price / b.price - 1 AS mv, a.sigma - b.sigma AS ds, a.r - b.r AS dr, a.ordinal - b.ordinal AS n
    FROM full_rep a ASOF JOIN full_rep b ON a.contract_id = b.contract_id AND a.report_day > b.report_day
),
parts AS (
    SELECT report_day, contract_id, prev_day, value - v0 AS change, coalesce(d0 * mv, 0) AS delta_part,
        coalesce(g0 * mv * mv / 2, 0) AS gamma_part, coalesce(100 * ve0 * ds, 0) AS vega_part, coalesce(100 * rh0 * dr, 0) AS rho_part,
        coalesce(th0 * n, 0) AS theta_part
    FROM pairs
)
SELECT *, change - delta_part - gamma_part - vega_part - rho_part - theta_part AS unexplained FROM parts
