"""Raw event log ingestion, with data quality and timeliness checks."""
