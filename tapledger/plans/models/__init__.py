"""Prediction, forecasting and segmentation models."""
