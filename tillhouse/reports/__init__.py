"""Revenue, KPI and customer reports over sales lines."""
