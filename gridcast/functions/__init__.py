"""Column expressions: time parsing and formatting, value cleaning, paths, statistics, sun position."""
