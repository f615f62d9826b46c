"""Reports and models for the tracker survey."""
