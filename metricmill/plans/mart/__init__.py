"""The daily data mart: feed and messenger activity aggregated by gender, age and OS."""
