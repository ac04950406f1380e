"""Column expressions shared by the operators. None of them starts a job."""
