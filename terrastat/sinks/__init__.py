"""Outputs: atomic table publication and CSV/JSON exports."""
