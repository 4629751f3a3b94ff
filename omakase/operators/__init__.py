"""Table operators shared by the reports."""
