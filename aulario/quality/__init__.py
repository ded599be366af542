"""Data quality checks on school deliveries: invalid files, bad values, gaps and mismatches."""
