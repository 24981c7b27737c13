SELECT trace_id, t.score_id AS time_score_id, predicted_remaining,
    s.score_id AS suffix_score_id, predicted_sequence
FROM (
    SELECT DISTINCT ON (trace_id) * FROM time_scores WHERE isfinite(predicted_remaining)
    ORDER BY trace_id, scored_at DESC, score_id DESC
) t FULL JOIN (
    SELECT DISTINCT ON (trace_id) * FROM usable_suffixes
    ORDER BY trace_id, scored_at DESC, score_id DESC
) s USING (trace_id)
WHERE trace_id IS NOT NULL
