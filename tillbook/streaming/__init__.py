"""Structured Streaming jobs over store uploads. Each resumes from its checkpoint."""
