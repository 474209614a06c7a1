"""Test helpers: reference geometry, a synthetic geospatial dataset, and result comparison."""
