"""Reports on the answers to all surveys."""
