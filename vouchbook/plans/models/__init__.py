"""Models trained on historical referrals. Predictions are returned with actual outcomes for evaluation."""
