"""Whole jobs and the queries built from them."""
