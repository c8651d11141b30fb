"""Risk: payment anomaly detection, velocity checks, account linking and fraud scoring."""
