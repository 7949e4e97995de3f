"""The statistical models: purchase timing and spend for lifetime value, boosted trees for churn."""
