"""Readers, conformers and writers for the restaurant tables."""
