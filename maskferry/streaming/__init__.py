"""Migrations and reply validation as restartable Structured Streaming queries."""
