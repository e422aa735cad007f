"""Column expressions for ids, seasons, numbers, names and markup."""
