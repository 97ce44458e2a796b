"""Schema-agnostic DataFrame -> DataFrame operators: cleaning, profiling,
ranking, analysis, statistics, geography, typing, versions and scans.
Column names and rules are always arguments."""
