"""Models that are fitted in Spark, saved as small tables and applied as column expressions."""
