"""Structured Streaming jobs over the order log and reviews."""
