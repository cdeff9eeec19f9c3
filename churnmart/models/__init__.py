"""Customer scoring, churn model training and score-based retention actions."""
