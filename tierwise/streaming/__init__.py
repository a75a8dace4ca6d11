"""Structured Streaming versions of the audience build and the campaign audits."""
