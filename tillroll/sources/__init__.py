"""Readers for inputs with explicit schemas, and writers for results and intermediate tables."""
