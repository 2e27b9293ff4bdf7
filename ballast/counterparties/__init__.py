"""Exposure to banks and securities firms, and losses under rating downgrade scenarios."""
