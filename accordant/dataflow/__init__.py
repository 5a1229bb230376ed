"""Joins, row numbering and intermediate storage designed to handle data skew."""
