"""Schema definitions: warehouse data types, table specs and column specs."""
