"""Card transaction transformations, from raw JSON parsing to reporting."""
