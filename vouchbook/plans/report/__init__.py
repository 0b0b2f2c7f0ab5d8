"""Referral reporting over a table: detail rows, ranking, export, saved requests and filter impact."""
