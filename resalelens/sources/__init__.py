"""Readers of the landed tables (batch and stream) and of exported CSV lines."""
