"""The monthly exposure fact: its feeds, adjustments, ratings, classifications and control totals."""
