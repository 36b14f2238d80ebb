"""Incremental jobs over arriving logs."""
