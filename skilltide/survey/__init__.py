"""Annual developer survey responses on roles, salaries and technologies."""
