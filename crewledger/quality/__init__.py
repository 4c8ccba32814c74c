"""Data quality: declared tests, integrity checks, statistical validation and quarantine."""
