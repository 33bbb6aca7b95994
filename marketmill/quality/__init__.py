"""Data quality: validation rules, quality gates, column profiling and analysis of known anomalies."""
