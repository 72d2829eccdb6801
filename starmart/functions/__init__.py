"""Column expressions for business rules shared across jobs. All run natively in the JVM."""
