SELECT stock_code, statements, n_entries FROM ${audit_coverage}
