-- The reconciliation of every known product type, as the report job exports it.
WITH r AS (SELECT contract_id, len(leg_marks) > 0 AS c, reported IS NOT NULL AS rp, reported, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'premium'), lambda m: coalesce(m.value, 0.0))), 0.0) AS premium, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'exercise_fee'), lambda m: coalesce(m.value, 0.0))), 0.0) AS exercise_fee, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.value, 0.0))), 0.0) AS value, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.delta, 0.0))), 0.0) AS delta, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.gamma, 0.0))), 0.0) AS gamma, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.theta, 0.0))), 0.0) AS theta, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.vega, 0.0))), 0.0) AS vega, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.rho, 0.0))), 0.0) AS rho, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.delta_cash, 0.0))), 0.0) AS delta_cash, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.gamma_cash, 0.0))), 0.0) AS gamma_cash, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.vanna, 0.0))), 0.0) AS vanna, coalesce(list_sum(list_transform(list_filter(leg_marks, lambda m: m.category = 'option'), lambda m: coalesce(m.vanna_cash, 0.0))), 0.0) AS vanna_cash FROM contracts WHERE (len(leg_marks) > 0 OR reported IS NOT NULL) AND option_type IN ('european_call', 'european_put', 'american_call', 'american_put', 'digital_call', 'digital_put', 'one_touch_up', 'one_touch_down', 'call_spread', 'put_spread', 'knock_out_call', 'knock_out_participating', 'knock_out_put', 'double_knock_out', 'participating_call', 'ladder_call', 'terminal_barrier_call', 'terminal_barrier_put', 'risk_reversal', 'range_digital', 'snowball', 'step_snowball', 'note_snowball', 'autocall_up', 'autocall_down', 'step_autocall', 'airbag', 'range_accrual'))
SELECT contract_id, CASE WHEN c AND rp THEN 'both' WHEN c THEN 'computed_only' ELSE 'reported_only' END AS side, CASE WHEN c THEN premium END AS computed_premium, reported.premium AS reported_premium, CASE WHEN c THEN exercise_fee END AS computed_exercise_fee, reported.exercise_fee AS reported_exercise_fee, CASE WHEN c THEN value END AS computed_value, reported.value AS reported_value, CASE WHEN c THEN delta END AS computed_delta, reported.delta AS reported_delta, CASE WHEN c THEN gamma END AS computed_gamma, reported.gamma AS reported_gamma, CASE WHEN c THEN theta END AS computed_theta, reported.theta AS reported_theta, CASE WHEN c THEN vega END AS computed_vega, reported.vega AS reported_vega, CASE WHEN c THEN rho END AS computed_rho, reported.rho AS reported_rho, CASE WHEN c THEN delta_cash END AS computed_delta_cash, reported.delta_cash AS reported_delta_cash, CASE WHEN c THEN gamma_cash END AS computed_gamma_cash, reported.gamma_cash AS reported_gamma_cash, CASE WHEN c THEN vanna END AS computed_vanna, reported.vanna AS reported_vanna, CASE WHEN c THEN vanna_cash END AS computed_vanna_cash, reported.vanna_cash AS reported_vanna_cash, c AND rp AND coalesce((CASE WHEN c THEN premium END IS NULL AND reported.premium IS NULL) OR abs(CASE WHEN c THEN premium END - reported.premium) <= 0.01, false) AND coalesce((CASE WHEN c THEN exercise_fee END IS NULL AND reported.exercise_fee IS NULL) OR abs(CASE WHEN c THEN exercise_fee END - reported.exercise_fee) <= 0.01, false) AND coalesce((CASE WHEN c THEN value END IS NULL AND reported.value IS NULL) OR abs(CASE WHEN c THEN value END - reported.value) <= 0.01, false) AND coalesce((CASE WHEN c THEN delta END IS NULL AND reported.delta IS NULL) OR abs(CASE WHEN c THEN delta END - reported.delta) <= 0.01, false) AND coalesce((CASE WHEN c THEN gamma END IS NULL AND reported.gamma IS NULL) OR abs(CASE WHEN c THEN gamma END - reported.gamma) <= 0.01, false) AND coalesce((CASE WHEN c THEN theta END IS NULL AND reported.theta IS NULL) OR abs(CASE WHEN c THEN theta END - reported.theta) <= 0.01, false) AND coalesce((CASE WHEN c THEN vega END IS NULL AND reported.vega IS NULL) OR abs(CASE WHEN c THEN vega END - reported.vega) <= 0.01, false) AND coalesce((CASE WHEN c THEN rho END IS NULL AND reported.rho IS NULL) OR abs(CASE WHEN c THEN rho END - reported.rho) <= 0.01, false) AND coalesce((CASE WHEN c THEN delta_cash END IS NULL AND reported.delta_cash IS NULL) OR abs(CASE WHEN c THEN delta_cash END - reported.delta_cash) <= 0.01, false) AND coalesce((CASE WHEN c THEN gamma_cash END IS NULL AND reported.gamma_cash IS NULL) OR abs(CASE WHEN c THEN gamma_cash END - reported.gamma_cash) <= 0.01, false) AND coalesce((CASE WHEN c THEN vanna END IS NULL AND reported.vanna IS NULL) OR abs(CASE WHEN c THEN vanna END - reported.vanna) <= 0.01, false) AND coalesce((CASE WHEN c THEN vanna_cash END IS NULL AND reported.vanna_cash IS NULL) OR abs(CASE WHEN c THEN vanna_cash END - reported.vanna_cash) <= 0.01, false) AS ok FROM r
