"""Analytics that support the weekly run: threshold tuning, cohort tracking and data audits."""
