"""Reading the catalog tables and loading the raw catalog feed."""
