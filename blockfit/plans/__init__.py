"""Model fitting: exact small solves on aggregated statistics and consensus ADMM."""
