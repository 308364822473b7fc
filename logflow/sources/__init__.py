"""Sources that convert stored tables, socket frames, probes, timers and document dumps into records."""
