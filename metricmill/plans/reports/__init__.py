"""Daily feed and app reports, and their underlying KPI tables."""

# Reports are sent at this UTC hour and cover the days up to and including yesterday.
REPORT_HOUR = 11
REPORT_DAYS = 7
