"""Cardiac admissions: a wide table of mostly raw string columns, one row per hospital stay record."""
