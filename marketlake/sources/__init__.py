"""Readers and writers for raw inputs, the Bronze, Silver and Gold layers, and auxiliary tables."""
