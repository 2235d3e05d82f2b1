"""Workforce reports and feeds: effective-dated HR records, absence, pay and reporting lines."""
