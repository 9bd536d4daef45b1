"""Reports built on the marts, derived dashboard metrics, and file exports."""
