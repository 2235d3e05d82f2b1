"""Read warehouse tables and code lists, and publish output tables and files."""
