"""Column expressions: text parsing, WKT, planar measures and JSON pages."""
