"""Portfolio monitoring: monthly movements, borrower concentrations and mortgage collateral headroom."""
