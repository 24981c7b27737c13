SELECT score_id, trace_id, prefix_len, model_version, predicted_codes, predicted_sequence
FROM usable_suffixes
