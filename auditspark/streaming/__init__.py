"""Structured Streaming versions of staging, latest case status and log counts."""
