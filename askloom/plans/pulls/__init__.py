"""Jobs that process zipped exports and refresh an entire account."""
