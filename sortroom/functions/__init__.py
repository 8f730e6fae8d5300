"""Native column expressions: Column in, Column out."""
