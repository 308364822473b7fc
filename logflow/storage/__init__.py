"""Durable job storage that survives executor loss, interruptions and reruns."""
