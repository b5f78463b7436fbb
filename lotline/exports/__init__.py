"""File exports for the BI model."""
