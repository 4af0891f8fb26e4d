"""Compositions of operators: the views, profiles, checks, reports and jobs."""
