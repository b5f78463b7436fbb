"""Models for risk, release time, demand forecasting, segmentation, anomaly detection and mix adjustment."""
