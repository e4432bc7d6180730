-- Live contract count, signed notional, cash delta and vega per underlying.
SELECT code, count(*) AS n_live, sum(actual_not_amt * pos) AS signed_notional, sum(coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.delta_cash, 0.0))), 0.0)) AS delta_cash, sum(coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.vega, 0.0))), 0.0)) AS vega FROM contracts WHERE (actual_end_date IS NULL OR actual_end_date > DATE '2021-03-31') GROUP BY code
