"""Shortage analysis: prevalence, cost impact, exposure and product-level risk prediction."""
