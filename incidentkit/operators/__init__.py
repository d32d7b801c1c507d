"""Generic DataFrame operators used by the analyses."""
