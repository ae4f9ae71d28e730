"""Multi-step plans: batch loads, replays, resets and the end-to-end run."""
