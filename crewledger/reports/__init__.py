"""Dashboard metrics for workforce, attrition, engagement, pay and organisation."""
