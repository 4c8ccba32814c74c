"""Generic DataFrame operators. They take column names as arguments and contain no HR logic."""
