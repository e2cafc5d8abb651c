"""Domain-agnostic DataFrame operators that take their key, date and value columns as arguments."""
