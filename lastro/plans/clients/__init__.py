"""Client-level milestones, history and returns."""
