"""Data lake layers: bronze (raw), silver (conformed) and gold (star schema with KPI flags)."""
