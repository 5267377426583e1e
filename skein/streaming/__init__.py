"""Continuous jobs over the message feed."""
