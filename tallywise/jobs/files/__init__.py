"""Jobs for files without a declared schema."""

from tallywise.jobs.files.profile import profile_csv

__all__ = ["profile_csv"]
