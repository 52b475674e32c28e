"""Staging views and star schema marts."""
