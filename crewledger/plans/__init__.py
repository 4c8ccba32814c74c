"""Multi-step pipelines: warehouse builds, data quality gates and rebuilds from a data delivery."""
