"""Composite jobs assembled from several analyses."""
