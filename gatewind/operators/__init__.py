"""General-purpose DataFrame operators, designed so that key skew does not produce oversized tasks."""
