"""Structured Streaming jobs that keep the fact and monthly totals up to date
from a stream of arrival files."""
