"""Loading, reporting and reconciliation for the employee, salary and department tables."""
