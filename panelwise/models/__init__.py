"""Age and gender models trained on app usage, and score calibration."""
