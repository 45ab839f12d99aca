"""Fraud signals for install farms, click spam and device ID resets."""
