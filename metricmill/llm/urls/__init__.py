"""URL filtering: host and path rules, then a blocklist lookup with a blocked Bloom prefilter."""
