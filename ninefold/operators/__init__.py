"""Source-agnostic DataFrame operators."""
