"""Audit how term distributions differ between the sources of each language."""
