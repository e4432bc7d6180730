-- Price paths laid out long: one row per path and step with its trading day.
WITH p AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path_id ORDER BY shard) AS rn FROM price_paths) WHERE rn = 1
),
s AS (
    SELECT p.path_id, p.code, p.start_day, CAST(i AS INTEGER) AS step, p.prices[i + 1] AS price, b.ordinal + i AS ord
    FROM p LEFT JOIN trading_calendar b ON b.day = p.start_day, range(1, len(p.prices)) t(i)
)
SELECT s.path_id, s.code, s.start_day, s.step, c.day, s.price
FROM s LEFT JOIN trading_calendar c ON c.is_trading AND c.ordinal = s.ord
