"""Writers for served tables, pipe-delimited extracts and relational databases."""
