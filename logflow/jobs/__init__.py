"""Batch jobs. Each validates its settings, writes its outputs under one folder, and returns a report."""
