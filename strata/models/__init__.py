"""Models trained on a store's data: call quality, filter outcome and load anomaly detection."""
