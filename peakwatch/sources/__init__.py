"""Readers and writers for input tables, label files, reports and incrementally updated stores."""
