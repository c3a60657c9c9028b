"""Table loading, raw payload parsing and validation."""
