"""Web archives: WARC records in seekable Zstandard bundles, with a record index."""
