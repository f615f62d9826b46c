"""Writers for the result tables. They never delete or overwrite existing data."""
