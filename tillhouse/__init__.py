"""A retail lakehouse built on plain PySpark, with raw feed ingestion, a star schema, reports and pipeline telemetry."""
