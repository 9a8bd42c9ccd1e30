"""Generic DataFrame operators, parameterized by column name, with no ICU-specific logic."""
