"""Models trained on orders and profiles, each with an evaluation report on holdout data."""
