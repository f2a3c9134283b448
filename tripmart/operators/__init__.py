"""General-purpose DataFrame operators that remain distributed under heavy key skew."""
