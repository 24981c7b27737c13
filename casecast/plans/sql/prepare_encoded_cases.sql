SELECT trace_id, codes AS sequence_tokenized, steps AS activity_durations,
    gaps AS transition_durations, total_duration,
    features[1] AS account_ref, features[2] AS channel, features[3] AS product,
    features[4] AS urgency, features[5] AS district, features[6] AS is_vip
FROM coded_cases JOIN cases USING (trace_id)
