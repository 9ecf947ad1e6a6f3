"""Readers, writers and storage helpers for the trip lake."""
