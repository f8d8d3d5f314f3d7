"""Table dataflows of the warehouse, from typed facts to reports."""
