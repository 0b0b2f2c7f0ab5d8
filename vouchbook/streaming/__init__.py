"""Structured Streaming jobs that incrementally update tables as referrals, changes and workbooks arrive.

Referrals can arrive months late and must never be dropped, so no job uses a watermark.
"""
