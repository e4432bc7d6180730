-- Twelve measures per contract summed from its leg marks.
SELECT contract_id, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'premium'), lambda m: coalesce(m.value, 0.0))), 0.0) AS premium, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'exercise_fee'), lambda m: coalesce(m.value, 0.0))), 0.0) AS exercise_fee, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.value, 0.0))), 0.0) AS value, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.delta, 0.0))), 0.0) AS delta, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.gamma, 0.0))), 0.0) AS gamma, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.theta, 0.0))), 0.0) AS theta, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.vega, 0.0))), 0.0) AS vega, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.rho, 0.0))), 0.0) AS rho, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.delta_cash, 0.0))), 0.0) AS delta_cash, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.gamma_cash, 0.0))), 0.0) AS gamma_cash, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.vanna, 0.0))), 0.0) AS vanna, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.vanna_cash, 0.0))), 0.0) AS vanna_cash FROM contracts
