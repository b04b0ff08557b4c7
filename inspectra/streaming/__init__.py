"""Structured Streaming variants of staging and upserts: state lives in the target tables."""
