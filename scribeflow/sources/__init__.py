"""Readers for inputs that are not plain log tables (audio inboxes)."""
