"""Basel III disclosures: credit valuation adjustment, and credit-spread risk in the banking book."""
