"""Analyses beyond the standard reports, organized by subject area."""
