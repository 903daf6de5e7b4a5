SELECT * FROM raw_facts
