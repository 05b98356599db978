"""End-to-end jobs composed from the operators, each a function of (spark, data folder)."""
