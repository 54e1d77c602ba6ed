"""Models trained with Spark on the full dataset: segmentation, forecasting and anomaly detection."""
