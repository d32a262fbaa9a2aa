"""Statistical models over tracts and map features. All are fitted by distributed aggregation."""
