"""Column expressions for WKT geometry, tags and names."""
