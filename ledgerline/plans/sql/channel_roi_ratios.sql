-- Margin of each cohort's first loans against the channel's spend on the registration day.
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
),
valid AS (
    SELECT DISTINCT ON (id) * FROM instalments WHERE status IN ('I', 'C')
),
inst AS (
    SELECT order_id,
        sum(CASE WHEN instalment_no = 1 THEN interest + service_fee + broker_fee + insurance_fee + guarantee_fee + guarantee_service_fee + security_fee + debt_management_fee + funding_service_fee END) AS s1,
        CAST(count_if(instalment_no = 1 AND (interest + service_fee + broker_fee + insurance_fee + guarantee_fee + guarantee_service_fee + security_fee + debt_management_fee + funding_service_fee) IS NULL) AS BIGINT) AS n1,
        CAST(count_if(instalment_no = 1) AS BIGINT) AS c1,
        sum(CASE WHEN instalment_no = 2 THEN interest + service_fee + broker_fee + insurance_fee + guarantee_fee + guarantee_service_fee + security_fee + debt_management_fee + funding_service_fee END) AS s2,
        CAST(count_if(instalment_no = 2 AND (interest + service_fee + broker_fee + insurance_fee + guarantee_fee + guarantee_service_fee + security_fee + debt_management_fee + funding_service_fee) IS NULL) AS BIGINT) AS n2,
        CAST(count_if(instalment_no = 2) AS BIGINT) AS c2
    FROM valid GROUP BY order_id
),
ml AS (
    SELECT o.id AS order_id, o.account_id, o.time_payout, lr.risk, lr.mob2, lr.mob3, o.funding_provider, o.principal, o.service_fee,
        o.guarantee_fee, o.interest, o.origin_terms,
        o.interest + o.service_fee + o.broker_fee + o.insurance_fee + o.guarantee_fee + o.guarantee_service_fee + o.security_fee + o.debt_management_fee + o.funding_service_fee AS all_fee,
        CASE WHEN i.c1 > 0 AND i.n1 = 0 THEN i.s1 END AS fee_1,
        CASE WHEN i.c2 > 0 AND i.n2 = 0 THEN i.s2 END AS fee_2
    FROM lr JOIN ord o ON o.id = lr.order_id LEFT JOIN inst i ON i.order_id = o.id
),
meas AS (
    SELECT account_id, order_id, funding_provider, time_payout,
        CAST(round(CASE WHEN funding_provider = 'Y' THEN service_fee ELSE 0 END, 4) AS DECIMAL(18,4)) AS gross_service_fee,
        CAST(round(CASE WHEN funding_provider = 'Y' THEN (1 - risk) * service_fee ELSE 0 END, 4) AS DECIMAL(18,4)) AS service_net,
        CAST(round(CASE WHEN funding_provider = 'Y' THEN (1 - risk) * guarantee_fee ELSE 0 END, 4) AS DECIMAL(18,4)) AS guarantee_net,
        CAST(round((1 - risk) * interest, 4) AS DECIMAL(18,4)) AS interest_net,
        CAST(round(risk * principal, 4) AS DECIMAL(18,4)) AS risk_cost,
        CASE WHEN funding_provider IS NOT NULL AND funding_provider <> 'Y' THEN
            CAST(round((1 - mob2) * fee_1 + (1 - mob3) * fee_2 + (1 - risk) * (all_fee - fee_1 - fee_2), 4) AS DECIMAL(18,4)) END AS income,
        CAST(coalesce(principal, 0) * CASE
            WHEN funding_provider IS NULL THEN 0
            WHEN funding_provider = 'Y' THEN CASE origin_terms WHEN 3 THEN 0.0235 WHEN 6 THEN 0.0413 WHEN 12 THEN 0.0777 ELSE 0 END
            ELSE CASE origin_terms WHEN 3 THEN 0.01795 WHEN 6 THEN 0.0359 WHEN 12 THEN 0.0718 ELSE 0 END
        END AS DECIMAL(18,5)) AS cost
    FROM ml
),
a AS (
    SELECT DISTINCT ON (log_id) * FROM tracking_log WHERE event_type = 'app_activation'
),
app_rows AS (
    SELECT
        channel,
        CASE
            WHEN contains(upper(channel), 'APP_STORE') OR channel = 'orchard' THEN 'IOS'
            WHEN starts_with(upper(channel), 'LOAN_SEEKSEM') OR starts_with(upper(channel), 'LOAN_FINDSEM')
                 OR starts_with(channel, 'LOAN_QUICKS') THEN 'SEM_ANDROID'
            ELSE 'ANDROID'
        END AS category
    FROM a
    WHERE channel IS NOT NULL AND time_first_access IS NOT NULL
      AND sdk_type IN ('I', 'R', 'S', 'W', 'L', 'J', 'B', 'X', 'A', 'U', 'C', 'M', 'P', 'G', 'T', 'N', 'F')
      AND (DATE '1970-01-01' + CAST(floor((time_created + 28800000) / 86400000.0) AS INTEGER)) <= DATE '2021-03-31'
),
w AS (
    SELECT DISTINCT ON (log_id) * FROM tracking_log WHERE event_type = 'web_signup'
),
e AS (
    SELECT * FROM w
    WHERE sdk_type IN ('I', 'R', 'S', 'W', 'L', 'J', 'B', 'X', 'A', 'U', 'C', 'M', 'P', 'G', 'T', 'N', 'F')
      AND (DATE '1970-01-01' + CAST(floor((time_updated + 28800000) / 86400000.0) AS INTEGER)) <= DATE '2021-03-31'
),
l AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY mobile ORDER BY time_updated DESC, log_id DESC) AS rn FROM e
    ) WHERE rn = 1
),
web_rows AS (
    SELECT
        c.stat AS channel,
        CASE
            WHEN starts_with(c.stat, 'seek') OR starts_with(c.stat, 'find') THEN 'SEM_H5'
            WHEN c.ads_type = 'I' THEN '信息流'
            ELSE 'H5'
        END AS category
    FROM l LEFT JOIN campaigns c ON c.id = l.act_id
),
u AS (
    SELECT * FROM app_rows UNION ALL SELECT * FROM web_rows
),
cmap AS (
SELECT
    channel,
    CASE
        WHEN channel = 'LOAN_PARTNER_X' THEN 'THIRD_PARTY'
        WHEN channel = 'hw_store' THEN 'ANDROID'
        ELSE min(category)
    END AS category
FROM u
WHERE channel IS NOT NULL
GROUP BY channel

),
acc AS (
    SELECT
        a.*,
        CASE WHEN a.act_id IS NOT NULL THEN c.stat ELSE a.channel_name END AS ch
    FROM loan_accounts a
    LEFT JOIN campaigns c ON c.id = a.act_id
    WHERE (DATE '1970-01-01' + CAST(floor((a.time_created + 28800000) / 86400000.0) AS INTEGER)) <= DATE '2021-03-31'
),
reg AS (
    SELECT
        acc.id AS account_id,
        (DATE '1970-01-01' + CAST(floor((acc.time_created + 28800000) / 86400000.0) AS INTEGER)) AS reg_day,
        acc.ch AS channel,
        coalesce(acc.ch, 'UNKNOW') AS channel_label,
        CASE WHEN acc.app_id IN (1, 2) THEN acc.app_id END AS business_type,
        coalesce(cmap.category, 'UNKNOW') AS category,
        acc.time_applied, acc.credits_status, acc.time_accepted, acc.first_limit, acc.act_id
    FROM acc LEFT JOIN cmap ON cmap.channel = acc.ch
),
spend AS (
-- Daily spend per resolved channel and app from JSON spend entries.
WITH s AS (
    SELECT *,
        CASE WHEN json_valid(info) THEN TRY_CAST(json_extract_string(info, '$.cost') AS DECIMAL(38,10)) END AS cost
    FROM channel_spend
),
k AS (
    SELECT s.*, c.stat AS stat, c.id IS NOT NULL AS is_campaign
    FROM s LEFT JOIN campaigns c ON CAST(c.id AS VARCHAR) = s.channel_id
    WHERE s.cost IS NOT NULL AND s.channel_id NOT IN ('88001', '88002', '88003')
)
SELECT (DATE '1970-01-01' + CAST(floor((spend_time + 28800000) / 86400000.0) AS INTEGER)) AS day,
    CASE WHEN channel_id = '88004' THEN 'LOAN_PARTNER_X' WHEN is_campaign THEN stat ELSE channel_id END AS channel,
    app_id,
    CAST(sum(cost) AS DECIMAL(18,2)) AS cost
FROM k GROUP BY ALL
),
loan AS (
    SELECT account_id, order_id, (DATE '1970-01-01' + CAST(floor((time_payout + 28800000) / 86400000.0) AS INTEGER)) AS pay_day,
        CASE WHEN funding_provider IS NULL THEN 0
            WHEN funding_provider = 'Y' THEN coalesce(service_net, 0) + coalesce(guarantee_net, 0) + coalesce(interest_net, 0)
            ELSE coalesce(income, 0) END - coalesce(risk_cost, 0) - coalesce(cost, 0) AS margin
    FROM meas
),
g AS (
    SELECT reg_day, category, channel_label, business_type, count(DISTINCT loan.account_id) AS borrowed,
        coalesce(sum(margin), 0) AS margin,
        coalesce(sum(margin) FILTER (pay_day BETWEEN reg_day AND reg_day), 0) AS m1,
        coalesce(sum(margin) FILTER (pay_day BETWEEN reg_day AND reg_day + 2), 0) AS m3,
        coalesce(sum(margin) FILTER (pay_day BETWEEN reg_day AND reg_day + 6), 0) AS m7,
        coalesce(sum(margin) FILTER (pay_day BETWEEN reg_day AND reg_day + 29), 0) AS m30
    FROM reg LEFT JOIN loan USING (account_id) GROUP BY ALL
),
s AS (
    SELECT g.*, coalesce(spend.cost, 0) AS spend
    FROM g LEFT JOIN spend ON spend.day = reg_day AND spend.channel = channel_label AND spend.app_id = business_type
)
SELECT reg_day, category, channel_label, business_type, borrowed, CAST(spend AS DECIMAL(18,2)) AS spend,
    CAST(margin AS DECIMAL(18,5)) AS margin,
    CASE WHEN spend > 0 THEN CAST(round(CAST(margin - spend AS DOUBLE) / CAST(spend AS DOUBLE), 4) AS DECIMAL(18,4)) END AS roi,
    CASE WHEN borrowed > 0 THEN CAST(round(CAST(spend AS DOUBLE) / borrowed, 4) AS DECIMAL(18,4)) END AS cost_per_borrower,
    CASE WHEN NOT spend > 0 THEN NULL WHEN m1 >= spend THEN 1 WHEN m3 >= spend THEN 3 WHEN m7 >= spend THEN 7
        WHEN m30 >= spend THEN 30 END AS payback_days
FROM s
