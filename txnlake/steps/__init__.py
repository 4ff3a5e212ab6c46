"""Individual pipeline steps, run in isolation to inspect their effect on a feed."""
