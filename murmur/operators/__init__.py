"""DataFrame -> DataFrame operators: reports, ingest, sentiment, phrases, data quality."""
