"""Keyed changelog operators: ordered scans, tables, joins and the reservation state machine."""
