SELECT source_file, row_no, period_month, fiscal_month, is_annual FROM ${typed_facts}
