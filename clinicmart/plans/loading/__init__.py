"""Nightly loads of the HR tables from staging, and validation of staged data."""
