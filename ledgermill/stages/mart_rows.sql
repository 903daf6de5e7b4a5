SELECT * FROM ${build_report_mart}
