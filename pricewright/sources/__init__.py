"""Readers and writers for listing tables, predictions and feature lists."""
