"""Spark analytics for a customer referral programme. This module exports the core reporting API."""

from vouchbook.operators.filters import Selection
from vouchbook.operators.normalize import MalformedDateError
from vouchbook.plans.report.referrals import (
    export_referrals,
    referral_detail,
    top_referrers,
)
from vouchbook.plans.uploads.report import run_report
from vouchbook.schema import MissingColumnsError
from vouchbook.sources.xlsx import read_uploads, read_workbooks, write_workbooks

__all__ = [
    "MalformedDateError",
    "MissingColumnsError",
    "Selection",
    "export_referrals",
    "read_uploads",
    "read_workbooks",
    "referral_detail",
    "run_report",
    "top_referrers",
    "write_workbooks",
]
