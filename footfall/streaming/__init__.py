"""Structured Streaming jobs over a topic. Each resumes from its checkpoint on restart."""
