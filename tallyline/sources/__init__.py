"""Readers: input tables by name, bank cells typed and quarantined, bank workbook and CSV files."""
