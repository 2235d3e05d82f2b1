"""Predictive models for clinic operations: missed appointments, request routing and demand forecasting."""
