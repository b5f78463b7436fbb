"""Data quality rules, audits, quarantine and reconciliation for validating the KPIs."""
