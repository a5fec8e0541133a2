"""Readers for the pump tables and gateway exports."""
