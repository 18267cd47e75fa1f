"""Spark ML models trained on the stock history: classification, forecasting and segmentation."""
