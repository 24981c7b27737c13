SELECT trace_id, n::INT AS n, last_activity, elapsed, input_1, input_2 FROM running_inputs
