"""Batch jobs built from the operators: loads, calendar, weekly review and analytics."""
