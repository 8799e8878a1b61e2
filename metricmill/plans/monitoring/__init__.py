"""15-minute feed and messenger metrics, with alerts for values outside their expected bands."""
