"""Readers for broker records, landed archives and the registry tables."""
