-- Offer batches per month and terms offered, those that led to a booked order, and the principal lent.
WITH o AS (
    SELECT l.loan_account_id AS account_id, l.time_created AS offered, p.terms
    FROM (SELECT DISTINCT ON (log_id) * FROM tracking_log WHERE event_type = 'offer' AND loan_account_id IS NOT NULL) l
    JOIN fee_products p ON p.id = l.candidate_id
),
b AS (
    SELECT account_id, offered, array_to_string(list_sort(list(DISTINCT terms)), ',') AS offered_terms FROM o GROUP BY ALL
),
ord AS (
    SELECT * FROM (
        SELECT id, account_id, status, time_created, principal, row_number() OVER (PARTITION BY id ORDER BY time_updated DESC,
            account_id DESC NULLS LAST, status DESC NULLS LAST, time_created DESC NULLS LAST, principal DESC NULLS LAST) AS rn
        FROM loan_orders WHERE dt = '20210331'
    ) WHERE rn = 1 AND status IN ('R', 'C')
),
sold AS (
    SELECT b.account_id, b.offered, count(*) AS orders, sum(ord.principal) AS principal
    FROM ord ASOF JOIN b ON b.account_id = ord.account_id AND b.offered <= ord.time_created GROUP BY ALL
)
SELECT strftime(DATE '1970-01-01' + CAST(floor((b.offered + 28800000) / 86400000.0) AS INTEGER), '%Y-%m') AS month, offered_terms,
    count(*) AS batches, count(orders) AS converted, CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders,
    CAST(coalesce(sum(principal), 0) AS DECIMAL(18,2)) AS principal,
    CAST(round(CAST(count(orders) AS DECIMAL(18,6)) / count(*), 4) AS DECIMAL(18,4)) AS conversion
FROM b LEFT JOIN sold USING (account_id, offered) GROUP BY ALL
