"""Readers and writers for the clinical extracts and the audit results."""
