"""Readers for the input tables, listing CSV files, income files and shapefiles."""
