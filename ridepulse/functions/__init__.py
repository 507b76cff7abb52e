"""Column expressions used across jobs: time parsing, money rounding, codes and text."""
