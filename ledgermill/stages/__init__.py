"""Individual job stages that run in isolation, for tracing a value or a stock through the pipeline."""
