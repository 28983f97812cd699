"""Readers for topic archives, live topics, offset commits and text logs."""
