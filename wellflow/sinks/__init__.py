"""Writers for tables, CSV, JSON and catalog text tables."""
