"""Scenario stress tests: four programmes that share one engine, plus the separate unsecured and taxi loan books."""
