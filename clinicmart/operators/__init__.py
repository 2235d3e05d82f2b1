"""Domain-agnostic DataFrame operators that stay parallel under heavy key skew."""
