"""Models trained on sales data: churn, spend, demand, recommendations, categories and price elasticity."""
