-- Closing quotes at their highest revision, without unusable rows.
SELECT code, day, price, sigma, r, dividend, revision FROM (
    SELECT *, row_number() OVER (
        PARTITION BY code, day
        ORDER BY revision DESC, price DESC NULLS LAST, sigma DESC NULLS LAST, r DESC NULLS LAST, dividend DESC NULLS LAST
    ) AS rn
    FROM market_quotes
) WHERE rn = 1 AND price IS NOT NULL AND sigma > 0
