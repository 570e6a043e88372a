"""Queries over the warehouse tables, each a DataFrame function, with the SQL
that states what it returns."""
