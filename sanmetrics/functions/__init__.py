"""Native Spark column expressions and helpers. Parsers return null for invalid input."""
