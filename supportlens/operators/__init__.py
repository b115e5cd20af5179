"""Reusable DataFrame -> DataFrame stages shared by the reports."""
