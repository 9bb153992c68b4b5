"""Skew-resistant DataFrame operators with no subsidy-specific logic."""
