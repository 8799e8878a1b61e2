"""Generic DataFrame-to-DataFrame operators, independent of the application's tables."""
