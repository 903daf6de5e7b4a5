SELECT stock_code FROM ${audit_coverage} WHERE refetch
