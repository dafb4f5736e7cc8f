"""Domain-agnostic primitives that stay exact and parallel under heavy key skew."""
