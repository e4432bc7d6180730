-- Live contract count, option value and premium amount per counterparty.
SELECT counter_party, count(*) AS n_live, sum(coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.value, 0.0))), 0.0)) AS value, sum(premium_amount) AS premium_amount FROM contracts WHERE (actual_end_date IS NULL OR actual_end_date > DATE '2021-03-31') GROUP BY counter_party
