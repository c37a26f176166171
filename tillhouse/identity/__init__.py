"""Identity resolution for customer accounts and order feed buyers."""
