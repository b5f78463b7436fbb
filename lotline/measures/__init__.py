"""The nine measures, each defined once, and the report pages that group them."""
