-- The event log once per event, with its event day and a late-arrival flag.
SELECT log_id, event_type, ad_id, mobile, user_id, loan_account_id, channel, sdk_type, act_id, project_id, result,
    candidate_id, time_created, time_first_access, time_updated, user_agent, referrer, dt,
    (DATE '1970-01-01' + CAST(floor((time_created + 28800000) / 86400000.0) AS INTEGER)) AS event_day, strptime(dt, '%Y%m%d')::DATE > (DATE '1970-01-01' + CAST(floor((time_created + 28800000) / 86400000.0) AS INTEGER)) AS late
FROM (SELECT DISTINCT ON (log_id) * FROM tracking_log)
WHERE event_type IN ('app_activation', 'web_signup', 'ab_assignment', 'offer')
