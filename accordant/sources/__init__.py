"""Readers and writers for CSV files, uploads stored in a table, entity lists, stored tables and exports."""
