"""Survival metrics not covered by the seven report tables."""
