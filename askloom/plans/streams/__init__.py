"""Jobs that read the downloads as streams."""
