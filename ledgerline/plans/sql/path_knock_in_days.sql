-- Steps at or below the knock-in barrier before knock-out, per contract and path.
WITH p AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path_id ORDER BY shard) AS rn FROM price_paths) WHERE rn = 1
),
snow AS (
    SELECT contract_id, code, begin_date AS start_day, initial_s AS s0, h_touch_ratio * initial_s AS ko,
        l_touch_ratio * initial_s AS ki, rebate AS coupon, ob_ser_date
    FROM contracts WHERE option_type = 'snowball'
),
obs AS (
    SELECT s.contract_id, CAST(c.ordinal - b.ordinal AS INTEGER) AS step, c.day
    FROM snow s, unnest(s.ob_ser_date) u(d)
    JOIN trading_calendar c ON c.day = u.d AND c.is_trading
    JOIN trading_calendar b ON b.day = s.start_day
    WHERE c.day > s.start_day
),
rq AS (
    SELECT code, day, r FROM (
        SELECT *, row_number() OVER (PARTITION BY code, day ORDER BY revision DESC, price DESC NULLS LAST,
            sigma DESC NULLS LAST, r DESC NULLS LAST, dividend DESC NULLS LAST) AS rn FROM market_quotes
    ) WHERE rn = 1
),
pairs AS (
    SELECT s.contract_id, p.path_id, p.prices, len(p.prices) - 1 AS last, s.s0, s.ko, s.ki, s.coupon, s.start_day, rq.r
    FROM snow s JOIN p ON p.code = s.code AND p.start_day = s.start_day
    LEFT JOIN rq ON rq.code = s.code AND rq.day = s.start_day
),
kos AS (
    SELECT pr.contract_id, pr.path_id, min(o.step) AS ko_step
    FROM pairs pr JOIN obs o ON o.contract_id = pr.contract_id
    WHERE o.step >= 1 AND o.step <= pr.last AND pr.prices[o.step + 1] >= pr.ko
    GROUP BY ALL
),
scored AS (
    SELECT pr.*, kos.ko_step, (SELECT min(o.day) FROM obs o WHERE o.contract_id = pr.contract_id AND o.step = kos.ko_step) AS ko_day,
        CAST(len(list_filter(range(1, greatest(pr.last, 1)), lambda s: pr.prices[s + 1] <= pr.ki AND (kos.ko_step IS NULL OR s < kos.ko_step))) AS INTEGER) AS ki_days
    FROM pairs pr LEFT JOIN kos ON kos.contract_id = pr.contract_id AND kos.path_id = pr.path_id
),
pay AS (
    SELECT contract_id, path_id,
        CASE WHEN ko_step IS NOT NULL THEN 'ko' WHEN ki_days > 0 THEN 'ki' ELSE 'neither' END AS outcome,
        ko_step, ko_day, ki_days,
        CASE
            WHEN ko_step IS NOT NULL THEN coupon * s0 * (ko_day - start_day) / 365.0 * exp(-r * ko_step / 244.0)
            WHEN ki_days > 0 THEN s0 * greatest(-1.0, least(0.0, prices[last + 1] / s0 - 1)) * exp(-r * last / 244.0)
            ELSE coupon * s0 * exp(-r * last / 244.0)
        END AS payoff
    FROM scored
)
SELECT contract_id, path_id, ki_days FROM pay
