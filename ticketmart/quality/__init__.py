"""Data quality checks on the models and audits that reconcile row counts between layers."""
