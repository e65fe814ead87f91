"""Utilities that keep task sizes bounded regardless of data volume or skew."""
