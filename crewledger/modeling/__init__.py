"""Statistical models built on the warehouse: exit risk, pay equity and tenure."""
