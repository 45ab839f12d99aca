"""Reports on cohorts, campaigns, engagement and revenue."""
