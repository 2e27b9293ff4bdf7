"""Job definitions and orchestration for the monthly batch."""
