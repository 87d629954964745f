"""Data sources: extracted sheet tables, daily deliveries and workbook files."""
