SELECT table_id, line_idx, period_idx, raw_value FROM ${statement_to_long}
