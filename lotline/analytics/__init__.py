"""Exact analyses that explain the KPIs: promised dates, root causes, backlog, customers, batches, recalls."""
