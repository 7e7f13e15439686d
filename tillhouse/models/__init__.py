"""Forecasting, segmentation and recommendation models trained on sales, inventory readings and run durations."""
