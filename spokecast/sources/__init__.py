"""Readers for raw files and payloads, and storage for job output tables."""
