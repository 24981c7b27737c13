SELECT DISTINCT ON (trace_id, model_version) trace_id, model_version, score_id, total_duration,
    predicted_total AS predicted_total_duration, sla, risk, risk_predicted,
    risk = risk_predicted AS correct_prediction
FROM matched_times
ORDER BY trace_id, model_version, scored_at DESC, score_id DESC
