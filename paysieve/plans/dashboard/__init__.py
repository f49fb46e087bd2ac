"""Dashboard summary, KPI cards, charts and alert queue."""
