"""Binary income classification (high or low) from questionnaire responses."""
