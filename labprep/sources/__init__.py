"""Readers that turn file listings and stored datasets into typed DataFrames."""
