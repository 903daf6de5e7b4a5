SELECT DISTINCT stock_code, latest_period_end FROM ${reporting_calendar}
