"""Reports on the catalog's data file and commit metadata."""
