"""Grok-style parsing: a library of named patterns, ordered rules, and tools for maintaining them."""
