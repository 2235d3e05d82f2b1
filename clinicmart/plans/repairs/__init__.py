"""Data quality checks and repairs. Repairs publish a corrected table and never modify their input in place."""
