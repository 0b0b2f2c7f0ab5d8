"""Graph analysis of direct and multi-hop referral relationships."""
