"""Generic DataFrame operators with no business logic."""
