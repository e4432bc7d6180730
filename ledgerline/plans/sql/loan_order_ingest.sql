-- The run day's valid order rows, one current row per order.
SELECT id, account_id, user_id, order_seq, status, funding_provider, product_user_type, product_id, terms, origin_terms, principal, interest, service_fee, broker_fee, insurance_fee, guarantee_fee, guarantee_service_fee, security_fee, debt_management_fee, funding_service_fee, total_credits, trace_id, score_set, score, rule_hits, time_created, time_payout, time_updated, dt FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY time_updated DESC, account_id DESC NULLS LAST, user_id DESC NULLS LAST, order_seq DESC NULLS LAST, status DESC NULLS LAST, funding_provider DESC NULLS LAST, product_user_type DESC NULLS LAST, product_id DESC NULLS LAST, terms DESC NULLS LAST, origin_terms DESC NULLS LAST, principal DESC NULLS LAST, interest DESC NULLS LAST, service_fee DESC NULLS LAST, broker_fee DESC NULLS LAST, insurance_fee DESC NULLS LAST, guarantee_fee DESC NULLS LAST, guarantee_service_fee DESC NULLS LAST, security_fee DESC NULLS LAST, debt_management_fee DESC NULLS LAST, funding_service_fee DESC NULLS LAST, total_credits DESC NULLS LAST, trace_id DESC NULLS LAST, score_set DESC NULLS LAST, score DESC NULLS LAST, rule_hits DESC NULLS LAST, time_created DESC NULLS LAST, time_payout DESC NULLS LAST, dt DESC NULLS LAST) AS rn
    FROM loan_orders
    WHERE dt = '20210331' AND id IS NOT NULL AND account_id IS NOT NULL AND status IS NOT NULL AND terms IS NOT NULL
      AND principal IS NOT NULL AND status IN ('R', 'C', 'P', 'F', 'X') AND terms IN (1, 3, 6, 12, 24) AND principal > 0
      AND NOT (status IN ('R', 'C') AND (time_payout IS NULL OR time_payout < time_created))
) WHERE rn = 1
