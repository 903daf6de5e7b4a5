SELECT DISTINCT source_file, metric_group, metric_name, order_index FROM ${clean_facts}
