"""Models trained on sales history: forecasting, risk scoring, segmentation, recommendations and anomaly detection."""
