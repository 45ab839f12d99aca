"""Consistency checks across the stored tables. Findings are returned as rows and never fail a job."""
