"""Referral programme analytics: trends, installations, outcomes and approximate metrics."""
