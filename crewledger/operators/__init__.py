"""Generic DataFrame operators with no HR logic. None requires a key's rows to fit in one task."""
