"""DataFrame operators: extracts, insights, reports and checks."""
