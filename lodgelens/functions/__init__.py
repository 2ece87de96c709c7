"""Scalar expression builders for number parsing, WKT, and planar and spherical geometry.

These functions take and return Spark SQL strings. An expression with hundreds of terms then needs
one JVM call rather than one per term, and can be used in both catalog views and DataFrames.
"""
