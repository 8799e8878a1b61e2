"""Input readers for Parquet files, file streams, databases and templated SQL."""
