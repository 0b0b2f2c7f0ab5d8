"""Referral attribution audits: duplicate claims, programme abuse and unreliable referrer names."""
