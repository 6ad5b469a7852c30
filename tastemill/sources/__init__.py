"""Readers that validate inputs, and writers that never expose partial output."""
