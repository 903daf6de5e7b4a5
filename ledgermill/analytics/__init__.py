"""Analytics tables: fundamentals, growth, ratios, rankings and fact store profiling."""
