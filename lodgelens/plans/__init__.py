"""Market business logic, written as DataFrame transformations."""
