"""Reading and writing: catalog tables, CSV files and raw export lines."""
