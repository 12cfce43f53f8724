"""Feature encoding, classification and model evaluation."""
