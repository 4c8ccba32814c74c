"""CSV ingestion (strict, lenient or with schema inference) and verified CSV export."""
