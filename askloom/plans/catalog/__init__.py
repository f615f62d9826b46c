"""Jobs that process the survey catalog."""
