"""Writers for destination tables, control tables, keyed tables and exported tabs."""
