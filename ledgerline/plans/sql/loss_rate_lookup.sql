-- Expected risk, mob2 and mob3 loss rates of each first loan from the banded loss table.
WITH ord AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY time_updated DESC, account_id DESC NULLS LAST, user_id DESC NULLS LAST, order_seq DESC NULLS LAST, status DESC NULLS LAST, funding_provider DESC NULLS LAST, product_user_type DESC NULLS LAST, product_id DESC NULLS LAST, terms DESC NULLS LAST, origin_terms DESC NULLS LAST, principal DESC NULLS LAST, interest DESC NULLS LAST, service_fee DESC NULLS LAST, broker_fee DESC NULLS LAST, insurance_fee DESC NULLS LAST, guarantee_fee DESC NULLS LAST, guarantee_service_fee DESC NULLS LAST, security_fee DESC NULLS LAST, debt_management_fee DESC NULLS LAST, funding_service_fee DESC NULLS LAST, total_credits DESC NULLS LAST, trace_id DESC NULLS LAST, score_set DESC NULLS LAST, score DESC NULLS LAST, rule_hits DESC NULLS LAST, time_created DESC NULLS LAST, time_payout DESC NULLS LAST, dt DESC NULLS LAST) AS rn
        FROM loan_orders WHERE dt = '20210331'
    ) WHERE rn = 1
),
first_loans AS (
    SELECT * FROM ord WHERE order_seq = 1 AND (DATE '1970-01-01' + CAST(floor((time_created + 28800000) / 86400000.0) AS INTEGER)) <= DATE '2021-03-31'
),
sb AS (
    SELECT id AS order_id, account_id, coalesce(score_set, '473') AS rule_set,
        CASE
            WHEN score IS NOT NULL THEN score
            WHEN coalesce(score_set, '473') = '473'
                THEN list_max(list_transform(list_filter(rule_hits, lambda h: h.rule_set_id = '473' AND h.score IS NOT NULL), lambda h: h.score))
        END AS score,
        total_credits, origin_terms, order_seq, time_created
    FROM ord
),
fl AS (
    SELECT sb.*, a.time_applied, a.act_id FROM sb JOIN loan_accounts a ON a.id = sb.account_id
    WHERE sb.order_seq = 1 AND (DATE '1970-01-01' + CAST(floor((sb.time_created + 28800000) / 86400000.0) AS INTEGER)) <= DATE '2021-03-31'
),
fl2 AS (
    SELECT fl.*,
        CASE
            WHEN (DATE '1970-01-01' + CAST(floor((fl.time_applied + 28800000) / 86400000.0) AS INTEGER)) < DATE '2018-12-12' THEN '433'
            WHEN (DATE '1970-01-01' + CAST(floor((fl.time_applied + 28800000) / 86400000.0) AS INTEGER)) <= DATE '2019-05-22' THEN '441'
            ELSE fl.rule_set
        END AS era_set,
        CASE WHEN c.ads_type = 'I' THEN 'feed' ELSE 'non_feed' END AS chan
    FROM fl LEFT JOIN campaigns c ON c.id = fl.act_id
),
bands AS (SELECT * FROM loss_rates WHERE dt = '20210331'),
prim AS (
    SELECT fl2.order_id, b.band_id, b.risk, b.mob2, b.mob3
    FROM fl2 JOIN bands b ON b.rule_set_id = fl2.era_set AND b.credits = fl2.total_credits AND b.terms = fl2.origin_terms
        AND b.channel = fl2.chan AND fl2.score > b.score_bin_min AND fl2.score <= b.score_bin_max
),
fall AS (
    SELECT fl2.order_id, b.risk, b.mob2, b.mob3
    FROM fl2 JOIN bands b ON b.rule_set_id = '473' AND b.credits = fl2.total_credits AND b.terms = fl2.origin_terms
        AND b.channel = fl2.chan AND fl2.score > b.score_bin_min AND fl2.score <= b.score_bin_max
),
lr AS (
    SELECT fl2.order_id, fl2.era_set AS rule_set,
        CAST(coalesce(p.risk, f.risk, 0) AS DECIMAL(18,8)) AS risk,
        CAST(coalesce(p.mob2, f.mob2, 0) AS DECIMAL(18,8)) AS mob2,
        CAST(coalesce(p.mob3, f.mob3, 0) AS DECIMAL(18,8)) AS mob3
    FROM fl2 LEFT JOIN prim p ON p.order_id = fl2.order_id LEFT JOIN fall f ON f.order_id = fl2.order_id
)
SELECT order_id, rule_set, risk, mob2, mob3 FROM lr
