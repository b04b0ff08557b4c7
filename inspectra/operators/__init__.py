"""Generic DataFrame operators; they know column names, not the quality domain."""
