"""Data quality jobs for exports and responses."""
