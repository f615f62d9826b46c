"""Reports and checks on the responses. Each reads only the export columns that it needs."""
