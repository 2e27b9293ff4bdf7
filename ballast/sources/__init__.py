"""Read input tables and spreadsheet exports, and store results by month."""
