"""Writers for scratch tables, published cohorts and tables upserted by key."""
